"""Live-feed records: parsing each record as one game, deduplicating deliveries,
validation, lateness and reconciliation with the archives.

A feed record holds one whole game, so parsing needs no shuffle: the text is split into
lines and the tag rules run as array expressions inside each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import chess
from rookery.functions import text as T

FEED_GAME_COLUMNS = ["feed_offset", "received_at", "site", "white", "black", "result",
                     "white_elo", "black_elo", "time_control", "opening", "utc_date",
                     "utc_time", "complete"]

_TAGS = (("Site", "site"), ("White", "white"), ("Black", "black"), ("Result", "result"),
         ("TimeControl", "time_control"), ("Opening", "opening"), ("UTCDate", "utc_date"),
         ("UTCTime", "utc_time"), ("Event", "event"))
_RATINGS = (("WhiteElo", "white_elo"), ("BlackElo", "black_elo"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; ``value`` is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _header_tags(pgn: Column) -> Column:
    """Array of (name, value) for the record's tag lines from its Event line to the next blank
    line; without an Event line, from the record's start."""
    def from_event(lines: Column) -> Column:
        event_at = F.array_position(F.transform(lines, lambda x: x.startswith("[Event ")), True)
        return F.slice(lines, F.greatest(event_at.cast("int"), F.lit(1)), F.size(lines))

    def to_blank(lines: Column) -> Column:
        blank_at = F.array_position(lines, "")
        return F.when(blank_at > 0, F.slice(lines, 1, blank_at - 1)).otherwise(lines)

    lines = F.transform(F.split(pgn, "\n"), lambda x: T.clean(x))
    tag_lines = F.filter(_once(_once(lines, from_event), to_blank), lambda x: x.startswith("["))
    return F.transform(tag_lines, lambda x: F.struct(T.tag_name(x).alias("name"),
                                                     T.tag_value(x).alias("value")))


def last_token_is_result(pgn: Column) -> Column:
    tokens = F.split(F.trim(pgn, F.lit(T.WHITESPACE)), r"\s+")
    return F.coalesce(F.try_element_at(tokens, F.lit(-1)).isin(*chess.RESULT_TOKENS), F.lit(False))


def _last_tag(tags: str, name: str) -> Column:
    named = F.filter(tags, lambda t: t["name"] == F.lit(name))
    return F.try_element_at(named, F.lit(-1))["value"]


def _last_rating(tags: str, name: str) -> Column:
    named = F.filter(tags, lambda t: t["name"] == F.lit(name))
    parsed = F.filter(F.transform(named, lambda t: T.parse_int(t["value"])), lambda v: v.isNotNull())
    return F.try_element_at(parsed, F.lit(-1))


def parse_feed(records: DataFrame) -> DataFrame:
    """Typed game columns for every record with text (one row per delivery).

    The tags pass through ``explode``, as Spark would copy a plain column's expression into every column that
    reads it. So each text is split once.
    """
    cols = [_last_tag("_tags", name).alias(c) for name, c in _TAGS]
    cols += [_last_rating("_tags", name).alias(c) for name, c in _RATINGS]
    return (records.filter(F.col("pgn").isNotNull())
            .select("feed_offset", "received_at", "pgn", F.explode(F.array(_header_tags(F.col("pgn")))).alias("_tags"))
            .select("feed_offset", "received_at", *cols,
                    last_token_is_result(F.col("pgn")).alias("complete")))


def first_delivery(records: DataFrame) -> DataFrame:
    """One row per feed offset: its earliest delivery (all deliveries carry the same text).

    ``min`` over (received_at, pgn) is combined map-side, so a replayed run of offsets never
    piles up in one task.
    """
    return (records.groupBy("feed_offset")
            .agg(F.min(F.struct("received_at", "pgn")).alias("_d"))
            .select("feed_offset", "_d.received_at", "_d.pgn"))


def feed_games(records: DataFrame) -> DataFrame:
    """Feed games, one per offset with its earliest receipt; keep-alives skipped."""
    return parse_feed(first_delivery(records.filter(F.col("pgn").isNotNull()))).select(
        *FEED_GAME_COLUMNS)


def feed_dedup(records: DataFrame) -> DataFrame:
    return records.groupBy("feed_offset").agg(
        F.min("received_at").alias("received_at"), F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"), F.max("pgn").alias("pgn"))


def played_at(utc_date: Column | str = "utc_date", utc_time: Column | str = "utc_time") -> Column:
    """UTC time a game was played, NULL when date or time is missing or invalid.

    Built from its parts in UTC explicitly, so the session's time zone plays no part."""
    d = F.col(utc_date) if isinstance(utc_date, str) else utc_date
    t = F.col(utc_time) if isinstance(utc_time, str) else utc_time
    ok = d.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$") & t.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    part = lambda c, pos, n: F.substring(c, pos, n).cast("int")
    stamp = F.try_make_timestamp(part(d, 1, 4), part(d, 6, 2), part(d, 9, 2), part(t, 1, 2),
                                 part(t, 4, 2), part(t, 7, 2).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(ok, stamp)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session's time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def lag_seconds(received: Column | str, played: Column | str) -> Column:
    r = F.col(received) if isinstance(received, str) else received
    p = F.col(played) if isinstance(played, str) else played
    return (F.unix_micros(r) - F.unix_micros(p)).cast("long") / 1_000_000


def late_records(games: DataFrame, max_delay_hours: float = 6.0) -> DataFrame:
    g = games.withColumn("played_at", played_at()).filter(F.col("played_at").isNotNull())
    lag = lag_seconds("received_at", "played_at")
    return (g.filter(lag > max_delay_hours * 3600)
            .select("feed_offset", "site", "played_at", "received_at", F.floor(lag).cast("long").alias("lag_seconds")))


def lag_quantiles(games: DataFrame, accuracy: int = 10_000) -> DataFrame:
    g = (games.withColumn("played_at", played_at()).filter(F.col("played_at").isNotNull())
         .withColumn("lag", F.floor(lag_seconds("received_at", "played_at")).cast("long"))
         .withColumn("time_category", chess.time_category(chess.base_seconds("time_control"))))
    agg = g.groupBy("time_category").agg(F.count(F.lit(1)).alias("records"),
                                         F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_q"))
    return agg.select("time_category", "records", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p99"))


def quarantine_reason(pgn: Column) -> Column:
    """First failing check of a feed record, NULL for a usable one."""
    lines = F.split(F.coalesce(pgn, F.lit("")), "\n")
    has_header = F.exists(lines, lambda x: T.clean(x).startswith(T.EVENT_PREFIX))
    has_result_tag = F.exists(_header_tags(F.coalesce(pgn, F.lit(""))),
                              lambda t: t["name"] == "Result")
    blank = pgn.isNull() | (F.trim(pgn, F.lit(T.WHITESPACE)) == "")
    return (F.when(blank, F.lit("empty"))
            .when(~has_header, F.lit("no_header"))
            .when(~last_token_is_result(pgn), F.lit("truncated"))
            .when(~has_result_tag, F.lit("no_result_tag")))


def feed_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid first deliveries, rejected offsets with reason)``."""
    firsts = first_delivery(records).withColumn("reason", quarantine_reason(F.col("pgn")))
    rejected = firsts.filter(F.col("reason").isNotNull()).select("feed_offset", "received_at", "reason")
    valid = firsts.filter(F.col("reason").isNull()).drop("reason")
    return valid, rejected


_COMPARED = ["result", "white_elo", "black_elo", "time_control", "opening"]


def reconcile_feed_archive(archive_games: DataFrame, feed: DataFrame) -> DataFrame:
    """Sites found only in archives, only in the feed, or in both (agreeing or not).

    Each side is first reduced to its distinct (site, compared fields) tuples, so copies
    of one game collapse before the joins.
    """
    a = archive_games.filter(F.col("site").isNotNull()).select("site", *_COMPARED).distinct()
    f = feed.filter(F.col("site").isNotNull()).select("site", *_COMPARED).distinct()
    cond = [a["site"] == f["site"]] + [a[c].eqNullSafe(f[c]) for c in _COMPARED]
    agreeing = a.join(f, cond, "left_semi").select("site").distinct().withColumn("_same", F.lit(True))
    sites = (a.select("site").distinct().withColumn("_a", F.lit(True))
             .join(f.select("site").distinct().withColumn("_f", F.lit(True)), "site", "full_outer")
             .join(agreeing, "site", "left"))
    status = (F.when(F.col("_a") & F.col("_f") & F.coalesce(F.col("_same"), F.lit(False)),
                     F.lit("both_same"))
              .when(F.col("_a") & F.col("_f"), F.lit("both_differ"))
              .when(F.col("_a"), F.lit("archive_only")).otherwise(F.lit("feed_only")))
    return sites.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("games"))


UPSERT_COLUMNS = ["site", "source", "arrived_at", "white", "black", "result", "white_elo",
                  "black_elo", "time_control", "opening", "utc_date", "utc_time"]


def arrivals(archive_games: DataFrame, archive_files: DataFrame, feed: DataFrame) -> DataFrame:
    """Archive rows (arriving at their file's landing time) and complete feed games (at
    their receipt), in one shape with a precedence key for the upsert."""
    payload = ["white", "black", "result", "white_elo", "black_elo", "time_control", "opening",
               "utc_date", "utc_time"]
    a = (archive_games.join(archive_files.select("archive_id", "landed_at"), "archive_id", "left")
         .select("site", F.lit("archive").alias("source"), F.col("landed_at").alias("arrived_at"),
                 *payload, F.lit(1).alias("_src_rank"), "archive_id", "first_line_no"))
    f = (feed.filter(F.col("complete"))
         .select("site", F.lit("feed").alias("source"), F.col("received_at").alias("arrived_at"),
                 *payload, F.lit(0).alias("_src_rank"),
                 F.lit(None).cast("long").alias("archive_id"), F.col("feed_offset").alias("first_line_no")))
    return a.unionByName(f).filter(F.col("site").isNotNull())


MERGE_KEEP = ["_src_rank", "archive_id", "first_line_no"]


def latest_by_site(arrivals_df: DataFrame) -> DataFrame:
    """Per site, the latest arrival; on equal times a feed row wins, then the smaller
    archive id, then the smaller position. A pure function of the set of arrivals, so
    merging the same input again, in any order or batches, changes nothing. The precedence
    columns are kept so the result can be merged again."""
    key = F.struct(F.col("arrived_at"), (-F.col("_src_rank")).alias("_r"),
                   (-F.coalesce(F.col("archive_id"), F.lit(0))).alias("_a"),
                   (-F.col("first_line_no")).alias("_l"))
    payload = [c for c in UPSERT_COLUMNS if c != "site"] + MERGE_KEEP
    best = (arrivals_df.groupBy("site")
            .agg(F.max_by(F.struct(*payload), key).alias("_w")))
    return best.select("site", *[F.col("_w." + c).alias(c) for c in payload])
