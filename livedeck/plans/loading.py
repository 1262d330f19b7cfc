"""Checked loads: each table is tested against its declared rules before it is written.

Two load styles are offered:

* ``load_cards``, ``load_events_quarantine`` and ``load_card_hands`` write the rows that
  pass to the table and the others, with the names of the rules they break, to a
  quarantine table. They return one report row per input row (or event).
* ``load_star_schema`` loads the five tables parents first, each all or nothing: a table
  with any violation is left unwritten.

Every write replaces its table whole, so a rerun leaves the same contents.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck.operators import audits
from livedeck.operators.staged_csv import parse_lines
from livedeck.runtime import Scratch
from livedeck.schemas import (
    CARDS,
    EVENT_COLUMNS,
    GAME_EVENTS,
    GAME_SEASONS_SCHEMA,
    GAMES_SCHEMA,
    LOAD_ORDER,
    SEED_GAME_SEASONS,
    SEED_GAMES,
    TABLE_SPECS,
)
from livedeck.sources.stage import list_stage, read_stage_lines, read_staged_csv, relative_path
from livedeck.sources.tables import read_table
from livedeck.storage import DEFAULT_DATABASE, ensure_database, write_table


def seed_dimensions(spark: SparkSession, database: str = DEFAULT_DATABASE) -> dict[str, DataFrame]:
    """Write the seed rows of ``games`` and ``game_seasons`` into a new environment's namespace.

    The seeds are a handful of literal rows; the tables they start are extended by later
    loads of the catalogue exports.
    """
    ensure_database(spark, database)
    return {
        "games": write_table(spark.createDataFrame(SEED_GAMES, GAMES_SCHEMA), "games", database),
        "game_seasons": write_table(spark.createDataFrame(SEED_GAME_SEASONS, GAME_SEASONS_SCHEMA), "game_seasons", database),
    }


def _pair_known(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add ``_pair_known``: whether (season_id, game_id) is a pair of the season table."""
    pairs = seasons.select("season_id", "game_id").dropDuplicates().withColumn("_pair_known", F.lit(True))
    return df.join(pairs, ["season_id", "game_id"], "left").withColumn(
        "_pair_known", F.coalesce(F.col("_pair_known"), F.lit(False))
    )


def _unknown_pair() -> F.Column:
    return F.col("season_id").isNotNull() & F.col("game_id").isNotNull() & ~F.col("_pair_known")


def _write_split(checked: DataFrame, columns: list[str], table: str, database: str) -> None:
    """Write accepted rows to ``table`` and rejected rows with reasons to ``<table>_quarantine``.

    ``checked`` is persisted once so that both writes read the same checked rows.
    """
    checked = checked.persist()
    try:
        write_table(checked.filter(F.col("accepted")).select(*columns), table, database)
        write_table(checked.filter(~F.col("accepted")).select(*columns, "reasons"), f"{table}_quarantine", database)
    finally:
        checked.unpersist()


def check_cards(cards: DataFrame, seasons: DataFrame) -> DataFrame:
    """Cards with ``accepted`` and ``reasons`` (length and season-pair rules)."""
    limits = CARDS.max_lengths
    rules = {
        "long_game_name": audits.over_limit("game_name", limits["game_name"]),
        "long_season_name": audits.over_limit("season_name", limits["season_name"]),
        "long_card_type": audits.over_limit("card_type", limits["card_type"]),
        "unknown_season_game": _unknown_pair(),
    }
    return (
        _pair_known(cards, seasons)
        .withColumn("reasons", audits.rule_reasons(rules))
        .withColumn("accepted", F.size("reasons") == 0)
    )


def load_cards(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the valid cards and quarantine the rest; report every card with its broken rules."""
    checked = check_cards(read_table(spark, root, "cards"), read_table(spark, root, "game_seasons"))
    columns = [f.name for f in CARDS.schema.fields]
    _write_split(checked, columns, "cards", database)
    return spark.table(f"{database}.cards").select("card_id", F.lit(True).alias("accepted"),
                                                   F.array().cast("array<string>").alias("reasons")).unionByName(
        spark.table(f"{database}.cards_quarantine").select("card_id", F.lit(False).alias("accepted"), "reasons")
    )


def check_events(events: DataFrame, seasons: DataFrame) -> DataFrame:
    """Distinct events with ``accepted`` and ``reasons`` (viewer, length and season-pair rules)."""
    limits = GAME_EVENTS.max_lengths
    rules = {
        "null_user": F.col("user_id").isNull(),
        "long_message_type": audits.over_limit("message_type", limits["message_type"]),
        "long_hand": audits.over_limit("hand_shuffled_card_ids", limits["hand_shuffled_card_ids"]),
        "long_match_end": audits.over_limit("match_end_card_ids", limits["match_end_card_ids"]),
        "long_reason": audits.over_limit("reason", limits["reason"]),
        "unknown_season_game": _unknown_pair(),
    }
    return (
        _pair_known(events.dropDuplicates(), seasons)
        .withColumn("reasons", audits.rule_reasons(rules))
        .withColumn("accepted", F.size("reasons") == 0)
    )


def load_events_quarantine(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load each delivered event once into a checked table; quarantine events that break a rule."""
    checked = check_events(read_table(spark, root, "game_events"), read_table(spark, root, "game_seasons"))
    _write_split(checked, EVENT_COLUMNS, "game_events", database)
    return spark.table(f"{database}.game_events").select(
        "event_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")
    ).unionByName(spark.table(f"{database}.game_events_quarantine").select("event_id", F.lit(False).alias("accepted"), "reasons"))


def check_card_hands(hands: DataFrame, cards: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct hand rows with ``accepted`` and ``reasons`` (key clash, unknown card or deal).

    Distinct rows sharing a key differ only in ``match_end_card``, so a key group holds at
    most three rows and the clash test is a window over tiny partitions. The catalogue is
    keyed by a 16-bit id and broadcast; the deal lookup is a shuffle join on event_id.
    """
    key = ["card_position", "event_id", "card_id"]
    distinct = hands.dropDuplicates()
    known_cards = F.broadcast(
        cards.select(F.col("card_id").cast("long").alias("card_id")).dropDuplicates().withColumn("_card", F.lit(True))
    )
    known_events = events.select("event_id").dropDuplicates().withColumn("_event", F.lit(True))
    flagged = (
        distinct.withColumn("_clash", F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1)
        .join(known_cards, "card_id", "left")
        .join(known_events, "event_id", "left")
    )
    rules = {
        "duplicate_key": F.col("_clash"),
        "unknown_card": F.col("_card").isNull(),
        "unknown_event": F.col("_event").isNull(),
    }
    return flagged.withColumn("reasons", audits.rule_reasons(rules)).withColumn("accepted", F.size("reasons") == 0)


def load_card_hands(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the valid hand slots as the hand table; quarantine the rest with reasons."""
    checked = check_card_hands(
        read_table(spark, root, "card_hands"), read_table(spark, root, "cards"), read_table(spark, root, "game_events")
    )
    columns = ["card_position", "card_id", "event_id", "match_end_card"]
    _write_split(checked, columns, "card_hands", database)
    out = ["card_position", "event_id", "card_id", "match_end_card", "accepted", "reasons"]
    return spark.table(f"{database}.card_hands").withColumn("accepted", F.lit(True)).withColumn(
        "reasons", F.array().cast("array<string>")
    ).select(*out).unionByName(
        spark.table(f"{database}.card_hands_quarantine").withColumn("accepted", F.lit(False)).select(*out)
    )


def load_staged_exports(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load the CSV exports in the staging folder ``root`` into the checked tables.

    Its folders ``cards``, ``game_events`` and ``card_hands`` hold any number of CSV files at
    any depth, each with a header and the columns of its table in their declared order. Every
    row is checked against the parents as loaded; bad rows go to ``<table>_quarantine``. Games
    and seasons are seeded if ``database`` has no season table yet. A file that is no CSV of
    its table fails the load.

    Returns, per table, the files and bytes found and the rows accepted and rejected.
    """
    ensure_database(spark, database)
    if not spark.catalog.tableExists(f"{database}.game_seasons"):
        seed_dimensions(spark, database)
    seasons = spark.table(f"{database}.game_seasons")

    def staged(name: str) -> DataFrame:
        return read_staged_csv(spark, posixpath.join(root, name), TABLE_SPECS[name].schema, quoted=name != "card_hands")

    def store(name: str, checked: DataFrame) -> DataFrame:
        _write_split(checked, TABLE_SPECS[name].schema.names, name, database)
        return spark.table(f"{database}.{name}")

    cards = store("cards", check_cards(staged("cards"), seasons))
    events = store("game_events", check_events(staged("game_events"), seasons))
    store("card_hands", check_card_hands(staged("card_hands"), cards, events))

    counts = ("files", "bytes", "accepted", "rejected")
    found = []
    for name in ("cards", "game_events", "card_hands"):
        sources = (
            (list_stage(spark, posixpath.join(root, name)), {"files": F.lit(1), "bytes": F.col("bytes")}),
            (spark.table(f"{database}.{name}"), {"accepted": F.lit(1)}),
            (spark.table(f"{database}.{name}_quarantine"), {"rejected": F.lit(1)}),
        )
        found += [rows.select(F.lit(name).alias("table_name"), *[given.get(c, F.lit(0)).cast("long").alias(c) for c in counts])
                  for rows, given in sources]
    return reduce(DataFrame.unionByName, found).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in counts])


# ---------------------------------------------------------------------------------------
# Loads that account for every staged line

#: Tables of a staging folder, parents first; their files lie in folders of these names.
STAGED_TABLES = ("cards", "game_events", "card_hands")


def _last_good_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the last line that breaks no rule."""
    return lines.where(F.size("reasons") == 0).groupBy(*key).agg(F.max(F.struct("file_path", "line_number")).alias("last"))


def check_staged_lines(lines: DataFrame, name: str, seasons: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Staged lines of table ``name``, parsed, with the ``reasons`` against each.

    ``loaded`` has the parent tables as loaded so far. A line of a key gives way to a later one
    (by file path, then line number) that breaks no rule.
    """
    spec = TABLE_SPECS[name]
    parsed = parse_lines(lines, spec.schema, quoted=name != "card_hands")
    rules = {
        "unparsed": ~F.col("parsed"),
        "null_value": F.col("parsed") & reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.not_null]),
        "too_long": reduce(lambda a, b: a | b, [audits.over_limit(c, n) for c, n in spec.max_lengths.items()], F.lit(False)),
    }
    for number, (columns, parent, parent_columns) in enumerate(spec.references):
        flag = f"_known_{number}"
        known = (seasons if parent == "game_seasons" else loaded[parent]).select(
            *[F.col(p).cast(spec.schema[c].dataType).alias(c) for c, p in zip(columns, parent_columns, strict=True)])
        parsed = parsed.join(known.dropna().distinct().withColumn(flag, F.lit(True)), list(columns), "left")
        missing = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]) & F.col(flag).isNull()
        reason = "unknown_season_game" if parent == "game_seasons" else "unknown_parent"
        rules[reason] = rules.get(reason, F.lit(False)) | missing
    checked = parsed.select("file_path", "line_number", *spec.schema.names, audits.rule_reasons(rules).alias("reasons"))
    key = list(spec.primary_key)
    place = F.struct("file_path", "line_number")
    superseded = F.when(F.coalesce(place < F.col("last"), F.lit(False)), F.array(F.lit("superseded"))).otherwise(
        F.array().cast("array<string>"))
    return checked.join(_last_good_lines(checked, key), key, "left").withColumn(
        "reasons", F.sort_array(F.concat("reasons", superseded))).drop("last")


def load_staging_folder(spark: SparkSession, stage: str, seasons: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load the card, event and hand files under ``stage`` into fresh tables, and account for every line.

    A file belongs to the table that one of its folders is named for; others are ignored. Files are
    listed in ``staged_files`` with their sizes. Cards load first, then events, then hands, each
    checked against its parents as just loaded. The tables hold exactly the accepted lines, and
    ``staged_lines_rejected`` the others with their text and reasons.

    Returns a row per line but the headers: table_name, file_path, line_number, accepted, reasons.
    """
    folder = F.regexp_extract("file_path", "(?:^|/)(" + "|".join(STAGED_TABLES) + ")/", 1)
    files = list_stage(spark, stage).withColumn("file_path", relative_path(F.col("file_path"), stage))
    write_table(files.withColumn("table_name", folder), "staged_files", database)
    with Scratch(spark, "staging-folder") as scratch:
        lines = scratch.store(read_stage_lines(spark, stage, scratch).withColumn("table_name", folder))
        loaded, reports = {}, []
        for name in STAGED_TABLES:
            own = lines.where(F.col("table_name") == name)
            checked = scratch.store(check_staged_lines(own, name, seasons, loaded))
            loaded[name] = write_table(
                checked.where(F.size("reasons") == 0).select(*TABLE_SPECS[name].schema.names), name, database)
            reports.append(checked.select(F.lit(name).alias("table_name"), "file_path", "line_number", "reasons"))
        report = reduce(DataFrame.unionByName, reports)
        write_table(report.where(F.size("reasons") > 0).join(
            lines, ["table_name", "file_path", "line_number"]), "staged_lines_rejected", database)
        return write_table(report.select(
            "table_name", "file_path", "line_number", (F.size("reasons") == 0).alias("accepted"), "reasons"),
            "staged_lines_report", database)


def card_catalogue_update(spark: SparkSession, root: str, database: str = "catalogue") -> DataFrame:
    """Apply an export of the card catalogue to the stored cards; return what it adds or changes.

    The last line of a card counts. Cards that the export lacks stay. The table ``cards`` is replaced whole,
    and lines that do not parse or name no card go to ``card_lines_rejected``. Each change lists the columns that
    differ, and the card's level before and after.
    """
    lines, columns = read_table(spark, root, "card_file_lines").dropDuplicates(["file_path", "line_number"]), CARDS.schema.names
    parsed = parse_lines(lines, CARDS.schema)
    row = F.struct(*columns)
    sent = parsed.where("card_id IS NOT NULL").groupBy("card_id").agg(F.max_by(row, F.struct("file_path", "line_number")).alias("sent"))
    stored = read_table(spark, root, "cards").select("card_id", row.alias("stored"))
    differs = [F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in sorted(columns)]
    with Scratch(spark, "catalogue") as scratch:
        both = scratch.store(stored.join(sent, "card_id", "full"))
        write_table(both.select(F.coalesce("sent", "stored").alias("card")).select("card.*"), "cards", database)
        write_table(parsed.where("card_id IS NULL").select("file_path", "line_number").join(
            lines, ["file_path", "line_number"]), "card_lines_rejected", database)
        added = F.col("stored").isNull()
        log = both.where(F.col("sent").isNotNull()).select(
            "card_id", F.when(added, "added").otherwise("changed").alias("change"),
            F.when(added, F.array().cast("array<string>")).otherwise(F.filter(F.array(*differs), lambda c: c.isNotNull())).alias("changed_columns"),
            F.col("stored.card_level").alias("level_before"), F.col("sent.card_level").alias("level_after"))
        return write_table(log.where("change = 'added' OR size(changed_columns) > 0"), "card_changes", database)


# ---------------------------------------------------------------------------------------
# All-or-nothing load of the whole schema

def _violations(name: str, df: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``df`` that break a rule of table ``name``, as a DataFrame of any shape."""
    spec = TABLE_SPECS[name]
    key = list(spec.primary_key)
    bad_key = audits.key_violations(df, name, key).select("key_value")
    checks = [bad_key]
    row_rules = [F.col(c).isNull() for c in spec.not_null if c not in key]
    row_rules += [audits.over_limit(c, n) for c, n in spec.max_lengths.items()]
    if row_rules:
        broken = row_rules[0]
        for r in row_rules[1:]:
            broken = broken | r
        checks.append(df.filter(F.coalesce(broken, F.lit(False))).select(F.lit("row").alias("key_value")))
    for child_cols, parent, parent_cols in spec.references:
        parent_df = loaded.get(parent)
        if parent_df is None:
            parent_df = df.sparkSession.createDataFrame([], TABLE_SPECS[parent].schema)
        orphans = audits.orphan_values(df, list(child_cols), parent_df, list(parent_cols))
        checks.append(orphans.select(F.lit("orphan").alias("key_value")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def load_star_schema(spark: SparkSession, root: str, database: str = "card_game") -> DataFrame:
    """Create the namespace and load games, seasons, cards, events and hands in that order.

    A table is written only if none of its rows breaks a rule; references are checked
    against the parent tables as loaded, so a child of a table left unwritten fails too.
    Returns table_name, rows_read, loaded, rows_loaded.
    """
    ensure_database(spark, database)
    loaded: dict[str, DataFrame] = {}
    report = []
    for name in LOAD_ORDER:
        df = read_table(spark, root, name)
        rows_read = df.count()
        ok = _violations(name, df, loaded).limit(1).count() == 0
        if ok:
            loaded[name] = write_table(df, name, database)
        report.append((name, rows_read, ok, rows_read if ok else 0))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, loaded boolean, rows_loaded bigint")


# ---------------------------------------------------------------------------------------
# The load reports stated in SQL over the input tables.

def _reasons_sql(rules: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in sorted(rules.items()))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_PAIR_UNKNOWN_SQL = (
    "(t.season_id IS NOT NULL AND t.game_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM game_seasons s WHERE s.season_id = t.season_id AND s.game_id = t.game_id))"
)

LOAD_CARDS_SQL = f"""
SELECT card_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT card_id, {_reasons_sql({
      "long_game_name": "length(game_name) > 16",
      "long_season_name": "length(season_name) > 13",
      "long_card_type": "length(card_type) > 36",
      "unknown_season_game": _PAIR_UNKNOWN_SQL,
  })} AS reasons FROM cards t)
"""

LOAD_EVENTS_QUARANTINE_SQL = f"""
SELECT event_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT event_id, {_reasons_sql({
      "null_user": "user_id IS NULL",
      "long_message_type": "length(message_type) > 19",
      "long_hand": "length(hand_shuffled_card_ids) > 40",
      "long_match_end": "length(match_end_card_ids) > 20",
      "long_reason": "length(reason) > 12",
      "unknown_season_game": _PAIR_UNKNOWN_SQL,
  })} AS reasons FROM (SELECT DISTINCT * FROM game_events) t)
"""

LOAD_CARD_HANDS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM card_hands),
k AS (SELECT card_position, event_id, card_id, COUNT(*) AS n FROM h GROUP BY 1, 2, 3)
SELECT card_position, event_id, card_id, match_end_card, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT t.card_position, t.event_id, t.card_id, t.match_end_card, {_reasons_sql({
      "duplicate_key": "k.n > 1",
      "unknown_card": "t.card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)",
      "unknown_event": "t.event_id NOT IN (SELECT event_id FROM game_events WHERE event_id IS NOT NULL)",
  })} AS reasons
  FROM h t JOIN k USING (card_position, event_id, card_id))
"""
