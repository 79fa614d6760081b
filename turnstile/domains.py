"""Declarations of the three ticket-sales domains.

The three message streams (cinema bookings, cricket matches, live shows) run
through the same layers and the same operators; only column names and a few
rules differ. Everything domain-specific lives in the frozen declarations
below, and every operator takes a :class:`Domain` instead of hard-coding names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    """One output column of a gold table.

    ``kind`` is ``"sum"`` (64-bit sum of ``column``), ``"count"`` (row count)
    or ``"avg2"`` (mean of ``column`` rounded half up to two decimals).
    """

    name: str
    kind: str
    column: str | None = None


@dataclass(frozen=True)
class GoldSpec:
    """A gold table: a group key, measures in output order and a sort rule.

    When ``sort_by`` names a measure the table is ranked by that measure,
    descending, with the key ascending (nulls first) as tie-breaker;
    when it is ``None`` the table is ordered by the key ascending, nulls first.
    ``top_n`` is how many rows the report lists.
    """

    name: str
    key: str
    measures: tuple[Measure, ...]
    sort_by: str | None
    top_n: int

    @property
    def columns(self) -> list[str]:
        return [self.key] + [m.name for m in self.measures] + ["gold_updated_at"]


@dataclass(frozen=True)
class Domain:
    """Roles of one message stream.

    ``fields`` are the seven payload fields in message order: id, three text
    fields, quantity, price and the payload time text.
    """

    name: str
    topic: str
    log_table: str
    label: str
    fields: tuple[str, ...]
    required_text: tuple[str, ...]
    revenue: str
    time_prefix: str
    gold: tuple[GoldSpec, ...]

    @property
    def id_col(self) -> str:
        return self.fields[0]

    @property
    def text_cols(self) -> tuple[str, ...]:
        return self.fields[1:4]

    @property
    def quantity(self) -> str:
        return self.fields[4]

    @property
    def price(self) -> str:
        return "price"

    @property
    def time_col(self) -> str:
        return f"{self.time_prefix}_timestamp"

    @property
    def hour_col(self) -> str:
        return f"{self.time_prefix}_hour"

    def gold_spec(self, name: str) -> GoldSpec:
        for spec in self.gold:
            if spec.name == name:
                return spec
        raise KeyError(f"{self.name} has no gold table {name!r}")


def _sum(name: str, column: str) -> Measure:
    return Measure(name, "sum", column)


def _count(name: str) -> Measure:
    return Measure(name, "count")


def _avg2(name: str, column: str) -> Measure:
    return Measure(name, "avg2", column)


MOVIES = Domain(
    name="movies",
    topic="movies",
    log_table="booking_log",
    label="MOVIE BOOKING",
    fields=("booking_id", "user", "movie", "city", "seats", "price", "timestamp"),
    # A booking may lack a city; user and movie are required.
    required_text=("user", "movie"),
    revenue="total_amount",
    time_prefix="booking",
    gold=(
        GoldSpec(
            "revenue_per_movie", "movie",
            (_sum("total_revenue", "total_amount"), _count("total_bookings"),
             _avg2("avg_ticket_price", "price"), _sum("total_seats_sold", "seats")),
            "total_revenue", 20),
        GoldSpec(
            "revenue_per_city", "city",
            (_sum("total_revenue", "total_amount"), _count("total_bookings"),
             _avg2("avg_booking_value", "total_amount")),
            "total_revenue", 10),
        GoldSpec(
            "seats_per_movie", "movie",
            (_sum("total_seats_sold", "seats"), _count("total_bookings"),
             _avg2("avg_seats_per_booking", "seats")),
            "total_seats_sold", 20),
        GoldSpec(
            "bookings_by_hour", "booking_hour",
            (_count("total_bookings"), _sum("total_revenue", "total_amount"),
             _avg2("avg_revenue_per_booking", "total_amount")),
            None, 24),
    ),
)

IPL = Domain(
    name="ipl",
    topic="ipl2026",
    log_table="match_log",
    label="IPL MATCH",
    fields=("match_id", "team1", "team2", "stadium", "tickets_sold", "price", "timestamp"),
    required_text=("team1", "team2", "stadium"),
    revenue="total_revenue",
    time_prefix="match",
    gold=(
        GoldSpec(
            "revenue_per_team", "team1",
            (_sum("total_revenue", "total_revenue"), _count("total_matches"),
             _avg2("avg_ticket_price", "price"), _sum("total_tickets_sold", "tickets_sold")),
            "total_revenue", 20),
        GoldSpec(
            "revenue_per_stadium", "stadium",
            (_sum("total_revenue", "total_revenue"), _count("total_matches"),
             _avg2("avg_match_revenue", "total_revenue"),
             _sum("total_tickets_sold", "tickets_sold")),
            "total_revenue", 20),
        GoldSpec(
            "tickets_per_team", "team1",
            (_sum("total_tickets_sold", "tickets_sold"), _count("total_matches"),
             _avg2("avg_tickets_per_match", "tickets_sold")),
            "total_tickets_sold", 20),
        GoldSpec(
            "matches_by_hour", "match_hour",
            (_count("total_matches"), _sum("total_revenue", "total_revenue"),
             _avg2("avg_revenue_per_match", "total_revenue")),
            None, 24),
    ),
)

LIVE = Domain(
    name="live",
    topic="events",
    log_table="show_log",
    label="EVENT BOOKING",
    fields=("event_id", "event_type", "artist", "location", "tickets", "price", "timestamp"),
    required_text=("event_type", "artist", "location"),
    revenue="total_revenue",
    time_prefix="event",
    gold=(
        GoldSpec(
            "revenue_per_artist", "artist",
            (_sum("total_revenue", "total_revenue"), _count("total_events"),
             _avg2("avg_ticket_price", "price"), _sum("total_tickets_sold", "tickets")),
            "total_revenue", 20),
        GoldSpec(
            "revenue_per_event_type", "event_type",
            (_sum("total_revenue", "total_revenue"), _count("total_events"),
             _avg2("avg_event_revenue", "total_revenue"), _sum("total_tickets_sold", "tickets")),
            "total_revenue", 20),
        GoldSpec(
            "tickets_per_location", "location",
            (_sum("total_tickets_sold", "tickets"), _count("total_events"),
             _avg2("avg_tickets_per_event", "tickets"), _sum("total_revenue", "total_revenue")),
            "total_tickets_sold", 10),
        GoldSpec(
            "events_by_hour", "event_hour",
            (_count("total_events"), _sum("total_revenue", "total_revenue"),
             _avg2("avg_revenue_per_event", "total_revenue")),
            None, 24),
    ),
)

DOMAINS: tuple[Domain, ...] = (MOVIES, IPL, LIVE)

# Topic name -> console label used when several topics are read together.
TOPIC_LABELS = {d.topic: d.label for d in DOMAINS}
UNKNOWN_TOPIC_LABEL = "UNKNOWN TOPIC"


def domain(name: str) -> Domain:
    for d in DOMAINS:
        if d.name == name:
            return d
    raise KeyError(f"unknown domain {name!r}")
