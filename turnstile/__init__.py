"""turnstile: ticket-sales message logs refined into revenue tables on Spark.

Keyed JSON messages about cinema bookings, cricket matches and live shows
flow through landing, bronze, silver and gold Parquet layers. Every layer is a
plain DataFrame transformation, run as a batch job or as a checkpointed
Structured Streaming query.
"""

__version__ = "0.1.0"
