"""Every operator on empty tables, rows of nulls, repeated rows and columns named like its own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from turnstile.llm import (
    articles,
    clusters,
    inner_products,
    languages,
    line_runs,
    manifests,
    mixing,
    neighbours,
    sharding,
    simhash,
    token_files,
    url_rules,
)
from turnstile.paths import new_run_root

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
PAGE = "page_id long, url string, html string"
VECTOR = "vec_id long, vector array<double>"
# Names that operators use inside.
CLASHING = ["row", "key", "rank", "bucket", "order", "shard", "slot", "pool", "doc", "twin", "runs", "fingerprint", "group", "best", "zone", "tokens"]


def judged(pages):
    rules = pages.sparkSession.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules)


def tokenized(docs):
    path = new_run_root(docs.sparkSession, "odd-tokens")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), path)
    return token_files.read_token_files(docs.sparkSession, path)


CASES = {
    "lines": (DOCUMENT, line_runs.without_repeated_lines, 5),
    "near copies": (DOCUMENT, simhash.near_copies, 5),
    "one of each": (DOCUMENT, simhash.keep_one_of_each, 2),
    "mix": (DOCUMENT, mixing.in_mixed_order, 5),
    "shards": (DOCUMENT, lambda df: sharding.shard_uniformly(df, 3), 5),
    "languages": (DOCUMENT, languages.in_documents, 5),
    "identified": (DOCUMENT, languages.keep_identified, 2),
    "proofs": (DOCUMENT, lambda df: manifests.prove_rows(df, "source", "doc_id", "text"), 5),
    "token files": (DOCUMENT, tokenized, 5),
    "clusters": (VECTOR, lambda df: clusters.cluster_vectors(df, 3, 2, 4)[0], 2),
    "urls": (PAGE, judged, 5),
    "articles": (PAGE, articles.extract_articles, 5),
    "products": (VECTOR, lambda df: inner_products.highest_products(df, F.lit(True), 2), 0),
    "neighbours": (VECTOR, lambda df: neighbours.nearest_neighbours(df, F.lit(True), 2), 0),
}
ROWS = {
    DOCUMENT: (1, "some words of a made-up text " * 5, "en", "a", 145),
    PAGE: (1, "http://example.org/es/1", "<article><p>Made-up words here.</p></article>"),
    VECTOR: (1, [1.0, 2.0]),
}


@pytest.mark.parametrize("name", CASES)
def test_odd_tables(spark, name):
    schema, operator, kept = CASES[name]
    row = ROWS[schema]
    table = spark.createDataFrame([row, row, *[(None,) * len(row)] * 3], schema)
    wide = table.withColumns({c: F.lit("own") for c in CLASHING if c not in table.columns})
    assert operator(wide).count() == kept
    assert operator(wide.limit(0)).count() == 0


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
