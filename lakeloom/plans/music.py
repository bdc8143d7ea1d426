"""Music star schema: songs, artists, users, time and songplays.

Sources: ``song_files`` (one song record per JSON file) and
``listen_events`` (the app's page-event log).

"First" and "last" follow an explicit arrival order, never file listing
order: songs by (source_file, title, duration), artists by (source_file,
song_id), plays by (source_file, ts, sessionId, itemInSession).  ``min_by`` /
``max_by`` over structs pick whole winning rows with map-side partial
aggregation, so a hot user or song never gathers its rows in one task.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import epoch_ms_hour, epoch_ms_to_date, try_parse_bigint
from lakeloom.operators.joins import lookup_join
from lakeloom.operators.keys import assign_dense_ids
from lakeloom.operators.merge import first_per_key
from lakeloom.session import new_run_folder
from lakeloom.sources.writers import write_version
from lakeloom.tables import read_table

PLAY_PAGE = "NextSong"
PLAY_ORDER = ["source_file", "ts", "sessionId", "itemInSession"]

SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]


def plays(log: DataFrame) -> DataFrame:
    """Rows of the activity log that are song plays."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def songs_dimension(song_files: DataFrame) -> DataFrame:
    """One row per song id; the first record (source_file, title, duration) wins whole."""
    records = song_files.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year",
        F.col("duration").cast("decimal(18,5)").alias("duration"), "source_file")
    first = first_per_key(records, ["song_id"], ["source_file", "title", "duration", "artist_id", "year"],
                          ["title", "artist_id", "year", "duration"])
    return first.select("song_id", "title", "artist_id", "year", "duration")


def artists_dimension(song_files: DataFrame) -> DataFrame:
    """One row per artist id; the artist's first record (source_file, song_id) wins whole."""
    records = song_files.where(F.col("artist_id").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("decimal(18,5)").alias("latitude"),
        F.col("artist_longitude").cast("decimal(18,5)").alias("longitude"),
        "source_file", "song_id")
    first = first_per_key(records, ["artist_id"], ["source_file", "song_id", "name", "location", "latitude",
                                                   "longitude"],
                          ["name", "location", "latitude", "longitude"])
    return first.select("artist_id", "name", "location", "latitude", "longitude")


def user_plays(log: DataFrame) -> DataFrame:
    """Plays by a known user, with the typed user id; an id that is no number, or too large for bigint, names nobody."""
    return plays(log).withColumn("user_id", try_parse_bigint("userId")).where(F.col("user_id").isNotNull())


def first_play_order() -> Column:
    """Arrival order for first-seen values, closed by the values themselves.

    Repeats of one play (equal in arrival order) are broken by preferring
    present names over NULL and then by the names, so the winner is unique
    and a recomputed task picks the same row.
    """
    return F.struct(*PLAY_ORDER, *[F.col(c).isNull() for c in ("firstName", "lastName", "gender")],
                    "firstName", "lastName", "gender")


def last_play_order() -> Column:
    """Arrival order for last-seen level; among repeats a present level wins."""
    return F.struct(*PLAY_ORDER, F.col("level").isNotNull(), "level")


def users_dimension(log: DataFrame) -> DataFrame:
    """First-seen name and gender, last-seen level per user, in arrival order."""
    p = user_plays(log)
    names = F.struct("firstName", "lastName", "gender")
    out = p.groupBy("user_id").agg(
        F.min_by(names, first_play_order()).alias("first"),
        F.max_by(F.col("level"), last_play_order()).alias("level"))
    return out.select("user_id", F.col("first.firstName").alias("first_name"),
                      F.col("first.lastName").alias("last_name"), F.col("first.gender").alias("gender"), "level")


def time_parts(ts: Column) -> list[Column]:
    """Calendar parts of an epoch-milliseconds play time, read as UTC."""
    day = epoch_ms_to_date(ts)
    return [
        epoch_ms_hour(ts).alias("hour"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.date_format(day, "EEEE").alias("weekday"),
    ]


def play_time_dimension(log: DataFrame) -> DataFrame:
    """One row per distinct play timestamp with hour, day, ISO week, month, year, weekday."""
    stamps = plays(log).select(F.col("ts").alias("start_time")).distinct()
    return stamps.select("start_time", *time_parts(F.col("start_time")))


def song_catalogue(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's name: the catalogue plays are matched against."""
    return songs.join(artists.select("artist_id", "name"), "artist_id")


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, artist name, duration) -> smallest matching song id and its artist id."""
    return song_catalogue(songs, artists).groupBy("title", "name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("match"))


def songplays_rows(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per play with song and artist ids found by title, artist and duration.

    A lookup join: the catalogue is reduced to one row per (title, artist
    name, duration), the smallest song id winning, so a play gets at most one
    match and a miss gives NULL ids; the row count always equals the number
    of plays.  A hot song only makes its join partition large, which
    adaptive execution splits.
    """
    return match_songplays(log, song_catalogue(songs, artists))


def match_songplays(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Songplay rows of ``log`` matched against a catalogue of
    (song_id, artist_id, title, name, duration) rows."""
    p = plays(log).select(
        F.col("ts").alias("start_time"),
        try_parse_bigint("userId").alias("user_id"),
        "level", F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        "song", "artist", F.col("length").cast("decimal(18,5)").alias("_len"))
    matched = lookup_join(p, catalogue, [F.col("song"), F.col("artist"), F.col("_len")],
                          ["title", "name", "duration"], ["song_id", "artist_id"])
    return matched.select("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
                          "user_agent")


def _songplay_buckets() -> dict:
    # Day, then second of play time: both order-consistent with start_time.
    # A window partition holds one second of plays; running totals are taken
    # per day, and only the per-day sums are totalled in one task.
    return {"_day_bucket": F.floor(F.col("start_time") / F.lit(86_400_000)),
            "_second_bucket": F.floor(F.col("start_time") / F.lit(1_000))}


SONGPLAY_ORDER_COLUMNS = ["start_time", "session_id", "user_id", "level", "song_id", "artist_id", "location",
                          "user_agent"]


def songplay_order() -> list[Column]:
    """Total order used to number plays (rows equal in it are identical)."""
    return [F.asc_nulls_first(c) for c in SONGPLAY_ORDER_COLUMNS]


def number_songplays(rows: DataFrame, start: int = 1) -> DataFrame:
    """Dense ``songplay_id`` from ``start`` in play order, bucket by bucket."""
    numbered = assign_dense_ids(rows, "songplay_id", songplay_order(), _songplay_buckets(), start=start)
    return numbered.select(*SONGPLAY_COLUMNS)


def songplays_fact(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    return number_songplays(songplays_rows(log, songs, artists))


class MusicStar:
    """The five music star tables, built lazily from the two sources."""

    def __init__(self, song_files: DataFrame, log: DataFrame):
        self.songs = songs_dimension(song_files)
        self.artists = artists_dimension(song_files)
        self.users = users_dimension(log)
        self.time = play_time_dimension(log)
        self.songplay_rows = songplays_rows(log, self.songs, self.artists)

    @property
    def songplays(self) -> DataFrame:
        return number_songplays(self.songplay_rows)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "MusicStar":
        return cls(read_table(spark, root, "song_files"), read_table(spark, root, "listen_events"))

    def tables(self) -> dict[str, DataFrame]:
        return {"songs": self.songs, "artists": self.artists, "users": self.users,
                "time": self.time, "songplays": self.songplays}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``count(*)`` of each table as (table_name, row_count) rows."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def music_table_row_counts(star: MusicStar) -> DataFrame:
    """Row counts of the five tables; songplays are counted without numbering them."""
    return table_row_counts({"songs": star.songs, "artists": star.artists, "users": star.users,
                             "time": star.time, "songplays": star.songplay_rows})


def unmatched_plays(log: DataFrame, star: MusicStar) -> DataFrame:
    """Song, artist and userId of the plays that no catalogue song fits by title, artist and length."""
    p = plays(log).select(
        "song", "artist", "userId",
        F.col("length").cast("decimal(18,5)").alias("_len"))
    lookup = song_lookup(star.songs, star.artists)
    return p.join(lookup, (p.song == lookup.title) & (p.artist == lookup.name) & (p._len == lookup.duration),
                  "left_anti").drop("_len")


def unmatched_play_titles(log: DataFrame, star: MusicStar) -> DataFrame:
    """Plays whose song is missing from the catalogue, per (song, artist).

    ``near_length_match`` flags titles whose artist and title exist with
    another duration: usually a length off by rounding, not a missing song.
    """
    lookup = song_lookup(star.songs, star.artists)
    unmatched = unmatched_plays(log, star)
    grouped = unmatched.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"))
    titles = lookup.select(F.col("title").alias("_t"), F.col("name").alias("_n")).distinct()
    flagged = grouped.join(titles, (grouped.song == titles._t) & (grouped.artist == titles._n), "left")
    return flagged.select("song", "artist", "plays", "users",
                          F.col("_t").isNotNull().alias("near_length_match"))


def unmatched_play_suggestions(log: DataFrame, star: MusicStar, tolerance_seconds: int = 1) -> DataFrame:
    """The catalogue song most likely meant by each (song, artist, length) that has no exact match.

    Titles and names are compared without regard to case (full upper-case
    forms, so 'ß' equals 'SS') and outer spaces; the duration may be off by
    ``tolerance_seconds``.  The closest duration wins, then the smallest song
    id.  Plays are counted before the join, so a popular title joins once.
    """
    played = plays(log).groupBy("song", "artist", F.col("length").cast("decimal(18,5)").alias("length")).agg(
        F.count(F.lit(1)).alias("plays"))
    catalogue = song_catalogue(star.songs, star.artists)
    exact = (played.song == catalogue.title) & (played.artist == catalogue.name) & (played.length == catalogue.duration)
    missed = played.join(catalogue, exact, "left_anti").withColumns(
        {"_title": F.upper(F.trim("song")), "_name": F.upper(F.trim("artist"))})
    songs = catalogue.select("song_id", "artist_id", "duration", F.upper(F.trim("title")).alias("_title"),
                             F.upper(F.trim("name")).alias("_name"))
    off = (F.col("duration") - F.col("length")).cast("decimal(19,5)")
    fits = missed.join(songs, ["_title", "_name"]).withColumn("seconds_off", off).where(
        F.abs("seconds_off") <= F.lit(tolerance_seconds))
    best = fits.groupBy("song", "artist", "length", "plays").agg(
        F.min(F.struct(F.abs("seconds_off").alias("by"), "song_id", "artist_id", "seconds_off")).alias("best"))
    return best.select("song", "artist", "length", "plays", "best.song_id", "best.artist_id", "best.seconds_off")


def song_catalog_conflicts(song_files: DataFrame) -> DataFrame:
    """Song ids delivered more than once with differing content (source file ignored)."""
    content = [c for c in song_files.columns if c != "source_file"]
    # Each whole record is packed into one struct so NULL equals NULL in the
    # distinct count, as DISTINCT does.
    grouped = song_files.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.count_distinct("title").alias("titles"),
        F.min("source_file").alias("first_source_file"))
    return grouped.where((F.col("records") > 1) & (F.col("versions") > 1))


def artist_spelling_variants(song_files: DataFrame) -> DataFrame:
    """Artists whose name or location differs between their song records."""
    grouped = song_files.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count_distinct(F.struct("artist_name")).alias("names"),
        F.count_distinct(F.struct("artist_location")).alias("locations"),
        F.count(F.lit(1)).alias("records"),
        F.min_by("artist_name", F.struct("source_file", "song_id")).alias("kept_name"))
    return grouped.where((F.col("names") > 1) | (F.col("locations") > 1))


TIME_PARTS = ["hour", "day", "week", "month", "year", "weekday"]


def _table_checks(df: DataFrame, table: str, key: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """All checks of one table in one pass: its primary key and row-level rules.

    Rows are grouped by the key once (partially aggregated, so a repeated key
    costs nothing extra); each group carries its row count and the number of
    rows breaking each rule, and one global aggregation totals them.  The wide
    result row is unpivoted into (check_type, table_name, column_name,
    violations) rows.  ``checks`` holds (check_type, column_name, violation
    predicate).
    """
    names = [f"{kind}:{column}" for kind, column, _ in checks]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                  *[F.count(F.when(bad, F.lit(1))).alias(n) for n, (_, _, bad) in zip(names, checks)])
    key_bad = F.col(key).isNull() | (F.col("_rows") > 1)
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(key_bad, F.col("_rows"))), F.lit(0)).cast("long").alias(f"primary_key:{key}"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
    return _check_rows(totals, table)


def _check_rows(totals: DataFrame, table: str) -> DataFrame:
    """One row of counts, in columns named ``check_type:column_name``, as a row per check."""
    long = totals.unpivot([], totals.columns, "check", "violations")
    return long.select(F.split("check", ":")[0].alias("check_type"), F.lit(table).alias("table_name"),
                       F.split("check", ":")[1].alias("column_name"), "violations")


def _reference_check(df: DataFrame, table: str, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows that name a parent which isn't there.  They are counted per name first, so only names are joined."""
    named = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    dangling = named.join(parent.select(F.col(key).alias(column)), column, "left_anti")
    return _check_rows(dangling.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias(f"foreign_key:{column}")), table)


def integrity_report(star, songplays: DataFrame | None = None) -> DataFrame:
    """Violation counts of every declared constraint of the music star.

    Dimensions are read once: one grouping by the primary key evaluates the
    key and all of the table's NOT NULL, CHECK and width rules together.
    Songplays are the largest table, with a key of its own for every row, so
    each of their checks reads just its own columns, and no task holds whole
    plays.  They are read several times: pass a stored star.
    """
    sp = star.songplays if songplays is None else songplays
    parents = [("start_time", star.time, "start_time"), ("user_id", star.users, "user_id"),
               ("song_id", star.songs, "song_id"), ("artist_id", star.artists, "artist_id")]
    required = sp.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"not_null:{c}")
                        for c in ["level", "session_id", "location", "user_agent"]])
    time_checks = [("not_null", c, F.col(c).isNull()) for c in TIME_PARTS]
    time_checks += [("check", c, F.col(c) < 0) for c in TIME_PARTS if c != "weekday"]
    parts = [
        _table_checks(star.songs, "songs", "song_id", [("check", "year", F.col("year") < 0)]),
        _table_checks(star.artists, "artists", "artist_id", []),
        _table_checks(star.users, "users", "user_id", [
            ("not_null", "level", F.col("level").isNull()),
            ("length", "gender", F.length(F.rtrim("gender")) > F.lit(1))]),
        _table_checks(star.time, "time", "start_time", time_checks),
        _table_checks(sp, "songplays", "songplay_id", []),
        *[_reference_check(sp, "songplays", column, parent, key) for column, parent, key in parents],
        _check_rows(required, "songplays"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Entry points: (spark, data folder) -> DataFrame.

def songs_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return songs_dimension(read_table(spark, root, "song_files"))


def artists_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return artists_dimension(read_table(spark, root, "song_files"))


def users_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return users_dimension(read_table(spark, root, "listen_events"))


def play_time_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return play_time_dimension(read_table(spark, root, "listen_events"))


def songplays_fact_query(spark: SparkSession, root: str) -> DataFrame:
    return MusicStar.from_folder(spark, root).songplays


def music_table_row_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return music_table_row_counts(MusicStar.from_folder(spark, root))


def music_integrity_checks_query(spark: SparkSession, root: str) -> DataFrame:
    """The star is written to the shared folder first, as its checks read it several times."""
    tables = write_version(spark, MusicStar.from_folder(spark, root).tables(), new_run_folder(spark, "music-star"))
    return integrity_report(SimpleNamespace(**tables))


def unmatched_play_titles_query(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "listen_events")
    return unmatched_play_titles(log, MusicStar(read_table(spark, root, "song_files"), log))


def unmatched_play_suggestions_query(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_play_suggestions(read_table(spark, root, "listen_events"), MusicStar.from_folder(spark, root))


def song_catalog_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return song_catalog_conflicts(read_table(spark, root, "song_files"))


def artist_spelling_variants_query(spark: SparkSession, root: str) -> DataFrame:
    return artist_spelling_variants(read_table(spark, root, "song_files"))


# DuckDB statements of the music star, used as test oracles.
MUSIC_SQL_CTES = """
WITH songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration,
      row_number() OVER (PARTITION BY song_id ORDER BY source_file, title, CAST(duration AS DECIMAL(18,5))) AS rn
    FROM song_files WHERE song_id IS NOT NULL) WHERE rn = 1
), artists AS (
  SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
      CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, CAST(artist_longitude AS DECIMAL(18,5)) AS longitude,
      row_number() OVER (PARTITION BY artist_id ORDER BY source_file, song_id) AS rn
    FROM song_files WHERE artist_id IS NOT NULL) WHERE rn = 1
), plays AS (
  SELECT * FROM listen_events WHERE page = 'NextSong'
), users AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT CAST(userId AS BIGINT) AS user_id,
      first_value(firstName) OVER w AS first_name, first_value(lastName) OVER w AS last_name,
      first_value(gender) OVER w AS gender,
      last_value(level) OVER (PARTITION BY userId ORDER BY source_file, ts, sessionId, itemInSession,
                                level IS NOT NULL, level
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS level,
      row_number() OVER w AS rn
    FROM plays WHERE regexp_full_match(userId, '[0-9]+')
    WINDOW w AS (PARTITION BY userId ORDER BY source_file, ts, sessionId, itemInSession, firstName IS NULL,
                 lastName IS NULL, gender IS NULL, firstName, lastName, gender)) WHERE rn = 1
), time AS (
  SELECT start_time, CAST((start_time // 3600000) % 24 AS INTEGER) AS hour,
    CAST(dayofmonth(epoch_ms(start_time)) AS INTEGER) AS day, CAST(weekofyear(epoch_ms(start_time)) AS INTEGER) AS week,
    CAST(month(epoch_ms(start_time)) AS INTEGER) AS month, CAST(year(epoch_ms(start_time)) AS INTEGER) AS year,
    dayname(epoch_ms(start_time)) AS weekday
  FROM (SELECT DISTINCT ts AS start_time FROM plays)
), lookup AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON a.artist_id = s.artist_id GROUP BY s.title, a.name, s.duration
), songplay_rows AS (
  SELECT p.ts AS start_time,
    CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS BIGINT) END AS user_id,
    p.level, l.song_id, l.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM plays p LEFT JOIN lookup l
    ON l.title = p.song AND l.name = p.artist AND l.duration = CAST(p.length AS DECIMAL(18,5))
), songplays AS (
  SELECT CAST(row_number() OVER (ORDER BY start_time, session_id NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
      song_id NULLS FIRST, artist_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) AS BIGINT) AS songplay_id,
    start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
  FROM songplay_rows
)
"""

SONGS_DIMENSION_SQL = MUSIC_SQL_CTES + "SELECT * FROM songs"
ARTISTS_DIMENSION_SQL = MUSIC_SQL_CTES + "SELECT * FROM artists"
USERS_DIMENSION_SQL = MUSIC_SQL_CTES + "SELECT * FROM users"
PLAY_TIME_DIMENSION_SQL = MUSIC_SQL_CTES + "SELECT * FROM time"
SONGPLAYS_FACT_SQL = MUSIC_SQL_CTES + "SELECT * FROM songplays"

MUSIC_TABLE_ROW_COUNTS_SQL = MUSIC_SQL_CTES + """
SELECT 'songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'time', count(*) FROM time
UNION ALL SELECT 'songplays', count(*) FROM songplays
"""

UNMATCHED_PLAY_TITLES_SQL = MUSIC_SQL_CTES + """
, unmatched AS (
  SELECT p.* FROM plays p LEFT JOIN lookup l
    ON l.title = p.song AND l.name = p.artist AND l.duration = CAST(p.length AS DECIMAL(18,5))
  WHERE l.song_id IS NULL
)
SELECT u.song, u.artist, CAST(count(*) AS BIGINT) AS plays,
  CAST(count(DISTINCT CASE WHEN u.userId <> '' THEN u.userId END) AS BIGINT) AS users,
  bool_or(EXISTS (SELECT 1 FROM lookup l WHERE l.title = u.song AND l.name = u.artist)) AS near_length_match
FROM unmatched u GROUP BY u.song, u.artist
"""

# DuckDB's upper() has no full upper-case form for 'ß', so it is spelled out first.
UNMATCHED_PLAY_SUGGESTIONS_SQL = MUSIC_SQL_CTES + """
, missed AS (
  SELECT p.song, p.artist, CAST(p.length AS DECIMAL(18,5)) AS length, count(*) AS plays
  FROM plays p LEFT JOIN lookup l
    ON l.title = p.song AND l.name = p.artist AND l.duration = CAST(p.length AS DECIMAL(18,5))
  WHERE l.song_id IS NULL GROUP BY 1, 2, 3
), fits AS (
  SELECT m.*, s.song_id, s.artist_id, s.duration - m.length AS seconds_off, row_number() OVER (
    PARTITION BY m.song, m.artist, m.length ORDER BY abs(s.duration - m.length), s.song_id) AS rn
  FROM missed m JOIN songs s ON upper(replace(trim(s.title, ' '), 'ß', 'ss')) = upper(replace(trim(m.song, ' '), 'ß', 'ss'))
    AND abs(s.duration - m.length) <= 1
  JOIN artists a ON a.artist_id = s.artist_id AND upper(replace(trim(a.name, ' '), 'ß', 'ss')) = upper(replace(trim(m.artist, ' '), 'ß', 'ss'))
)
SELECT song, artist, length, CAST(plays AS BIGINT) AS plays, song_id, artist_id,
  CAST(seconds_off AS DECIMAL(19,5)) AS seconds_off
FROM fits WHERE rn = 1
"""

SONG_CATALOG_CONFLICTS_SQL = """
SELECT song_id, CAST(count(*) AS BIGINT) AS records,
  CAST(count(DISTINCT (num_songs, artist_id, artist_latitude, artist_location, artist_longitude, artist_name,
                       title, duration, year)) AS BIGINT) AS versions,
  CAST(count(DISTINCT title) AS BIGINT) AS titles, min(source_file) AS first_source_file
FROM song_files WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(*) > 1 AND count(DISTINCT (num_songs, artist_id, artist_latitude, artist_location, artist_longitude,
                                        artist_name, title, duration, year)) > 1
"""

ARTIST_SPELLING_VARIANTS_SQL = """
SELECT artist_id, CAST(count(DISTINCT artist_name) + max(CASE WHEN artist_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS names,
  CAST(count(DISTINCT artist_location) + max(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS locations,
  CAST(count(*) AS BIGINT) AS records, arg_min(artist_name, (source_file, song_id)) AS kept_name
FROM song_files WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING names > 1 OR locations > 1
"""

MUSIC_INTEGRITY_CHECKS_SQL = MUSIC_SQL_CTES + """
, pk AS (
  SELECT 'songs' AS t, 'song_id' AS c, (SELECT coalesce(sum(n), 0) FROM (SELECT song_id, count(*) n FROM songs GROUP BY 1)
      WHERE song_id IS NULL OR n > 1) AS v
  UNION ALL SELECT 'artists', 'artist_id', (SELECT coalesce(sum(n), 0) FROM (SELECT artist_id, count(*) n FROM artists
      GROUP BY 1) WHERE artist_id IS NULL OR n > 1)
  UNION ALL SELECT 'users', 'user_id', (SELECT coalesce(sum(n), 0) FROM (SELECT user_id, count(*) n FROM users GROUP BY 1)
      WHERE user_id IS NULL OR n > 1)
  UNION ALL SELECT 'time', 'start_time', (SELECT coalesce(sum(n), 0) FROM (SELECT start_time, count(*) n FROM time
      GROUP BY 1) WHERE start_time IS NULL OR n > 1)
  UNION ALL SELECT 'songplays', 'songplay_id', (SELECT coalesce(sum(n), 0) FROM (SELECT songplay_id, count(*) n
      FROM songplays GROUP BY 1) WHERE songplay_id IS NULL OR n > 1)
)
SELECT 'primary_key' AS check_type, t AS table_name, c AS column_name, CAST(v AS BIGINT) AS violations FROM pk
UNION ALL SELECT 'foreign_key', 'songplays', 'start_time', (SELECT count(*) FROM songplays s
  WHERE s.start_time IS NOT NULL AND s.start_time NOT IN (SELECT start_time FROM time WHERE start_time IS NOT NULL))
UNION ALL SELECT 'foreign_key', 'songplays', 'user_id', (SELECT count(*) FROM songplays s
  WHERE s.user_id IS NOT NULL AND s.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
UNION ALL SELECT 'foreign_key', 'songplays', 'song_id', (SELECT count(*) FROM songplays s
  WHERE s.song_id IS NOT NULL AND s.song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL))
UNION ALL SELECT 'foreign_key', 'songplays', 'artist_id', (SELECT count(*) FROM songplays s
  WHERE s.artist_id IS NOT NULL AND s.artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'not_null', 'songplays', 'level', (SELECT count(*) FROM songplays WHERE level IS NULL)
UNION ALL SELECT 'not_null', 'songplays', 'session_id', (SELECT count(*) FROM songplays WHERE session_id IS NULL)
UNION ALL SELECT 'not_null', 'songplays', 'location', (SELECT count(*) FROM songplays WHERE location IS NULL)
UNION ALL SELECT 'not_null', 'songplays', 'user_agent', (SELECT count(*) FROM songplays WHERE user_agent IS NULL)
UNION ALL SELECT 'not_null', 'users', 'level', (SELECT count(*) FROM users WHERE level IS NULL)
UNION ALL SELECT 'not_null', 'time', 'hour', (SELECT count(*) FROM time WHERE hour IS NULL)
UNION ALL SELECT 'not_null', 'time', 'day', (SELECT count(*) FROM time WHERE day IS NULL)
UNION ALL SELECT 'not_null', 'time', 'week', (SELECT count(*) FROM time WHERE week IS NULL)
UNION ALL SELECT 'not_null', 'time', 'month', (SELECT count(*) FROM time WHERE month IS NULL)
UNION ALL SELECT 'not_null', 'time', 'year', (SELECT count(*) FROM time WHERE year IS NULL)
UNION ALL SELECT 'not_null', 'time', 'weekday', (SELECT count(*) FROM time WHERE weekday IS NULL)
UNION ALL SELECT 'check', 'songs', 'year', (SELECT count(*) FROM songs WHERE year < 0)
UNION ALL SELECT 'check', 'time', 'hour', (SELECT count(*) FROM time WHERE hour < 0)
UNION ALL SELECT 'check', 'time', 'day', (SELECT count(*) FROM time WHERE day < 0)
UNION ALL SELECT 'check', 'time', 'week', (SELECT count(*) FROM time WHERE week < 0)
UNION ALL SELECT 'check', 'time', 'month', (SELECT count(*) FROM time WHERE month < 0)
UNION ALL SELECT 'check', 'time', 'year', (SELECT count(*) FROM time WHERE year < 0)
UNION ALL SELECT 'length', 'users', 'gender', (SELECT count(*) FROM users WHERE length(rtrim(gender)) > 1)
"""


# Incremental maintenance of the star: merges of a new batch into stored tables.

def merge_song_records(stored_songs: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Add the batch's new songs to a stored songs table; stored songs never change.

    A song id already stored is ignored even if the batch carries another
    title (``ON CONFLICT DO NOTHING``); a new id is added once, its first
    record (source_file, title, duration) winning.
    """
    from lakeloom.operators.merge import insert_ignore

    batch = batch_records.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", F.col("duration").cast("decimal(18,5)").alias("duration"),
        "source_file")
    return insert_ignore(stored_songs, batch, ["song_id"], ["source_file", "title", "duration"])


def merge_user_plays(stored_users: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Upsert the users of a batch of log rows into a stored users table.

    Stored users keep name and gender and take the level of their last play
    in the batch (``ON CONFLICT DO UPDATE SET level``); new users are added
    with their first-play name and last-play level.
    """
    from lakeloom.operators.merge import upsert_columns

    batch_users = users_dimension(batch_log)
    return upsert_columns(stored_users, batch_users, ["user_id"], ["level"], [])


def append_songplays(stored_songplays: DataFrame | None, batch_log: DataFrame, songs: DataFrame,
                     artists: DataFrame) -> DataFrame:
    """The batch's plays with serial ids continuing after the stored maximum.

    Only the batch is returned (to be appended); the stored table is not
    rewritten.  With no stored rows numbering starts at 1.
    """
    from lakeloom.operators.keys import max_stored_id

    base = max_stored_id(stored_songplays, "songplay_id")
    return number_songplays(songplays_rows(batch_log, songs, artists), start=base + 1)
