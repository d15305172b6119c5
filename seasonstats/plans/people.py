"""The keyed biography table and the checks and lookups built on it.

Biographies arrive with exact repeats, conflicting re-entries and persons
filed twice under two ids. ``clean_people`` keys the table; the other jobs
validate it, match it against batting and find probable duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.functions.text import (
    calendar_date, fold_name, issue_list, normalize_name, whole_years_between,
)
from seasonstats.operators.keyed import greatest_per_key
from seasonstats.plans.seasons import clean_stints
from seasonstats.schemas import PEOPLE_COLUMNS, PEOPLE_KEY
from seasonstats.session import materialize
from seasonstats.sources.tables import read_source

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def clean_people(people: DataFrame) -> DataFrame:
    """One row per playerid: the greatest by the other 23 columns, NULL lowest.

    Text is compared and kept exactly, spaces, case and accents included.
    """
    return greatest_per_key(people.select(*PEOPLE_COLUMNS), PEOPLE_KEY,
                            [c for c in PEOPLE_COLUMNS if c != "playerid"])


def with_name_keys(people: DataFrame) -> DataFrame:
    """Add folded first and last names (``nf``, ``nl``) used for matching."""
    return people.withColumn("nf", normalize_name("namefirst")).withColumn(
        "nl", normalize_name("namelast"))


def duplicate_candidates(people: DataFrame) -> DataFrame:
    """Pairs of ids with equal folded names and equal, complete birth dates.

    A self equi-join on the match key; ``playerid_a < playerid_b`` keeps each
    pair once. The match key is the whole name plus the birth date, so
    groups are small; the pair output is what the caller asked for. The
    folded names are written once, so the Python folding runs once per row
    rather than once per side of the join.
    """
    keyed = materialize(with_name_keys(people).where(
        F.col("nf").isNotNull() & F.col("nl").isNotNull() & F.col("birthyear").isNotNull()
        & F.col("birthmonth").isNotNull() & F.col("birthday").isNotNull()
    ).select("playerid", "nf", "nl", "birthyear", "birthmonth", "birthday"), "folded_names")
    match = ["nf", "nl", "birthyear", "birthmonth", "birthday"]
    a = keyed.withColumnRenamed("playerid", "playerid_a")
    b = keyed.withColumnRenamed("playerid", "playerid_b")
    pairs = a.join(b, on=match).where(F.col("playerid_a") < F.col("playerid_b"))
    return pairs.select("playerid_a", "playerid_b",
                        F.concat_ws(" ", "nf", "nl").alias("name_key"), "birthyear")


def one_typo(a: Column, b: Column) -> Column:
    """Whether one typing error turns one of two different texts into the other.

    An error adds, leaves out or replaces a character, or swaps two neighbours.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(places, lambda i: F.concat(
        a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b, 1) == 1) | ((F.length(a) == F.length(b)) & swapped)


def name_typos(people: DataFrame) -> DataFrame:
    """Pairs of names that differ by one typing error and belong to players born on the same day.

    Names are folded as for ``duplicate_candidates``. Every distinct name of a
    birth date is listed as it is and with each of its characters left out. Two
    names one error apart share such an entry, so an equi-join brings them
    together and no others are compared but those that share one by chance.
    """
    born = ["birthyear", "birthmonth", "birthday"]
    named = with_name_keys(people.dropna(subset=["namefirst", "namelast", *born])).select(
        *born, "playerid", F.concat_ws(" ", "nf", "nl").alias("name"))
    names = materialize(named.groupBy(*born, "name").agg(F.sort_array(F.collect_set("playerid")).alias("ids")),
                        "folded_names")
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.col("name").substr(F.lit(1), i - 1), F.col("name").substr(i + 1, F.length("name"))))
    listed = names.select(*born, "name", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("entry"))
    a, b = listed.withColumnRenamed("name", "name_a"), listed.withColumnRenamed("name", "name_b")
    pairs = a.join(b, [*born, "entry"]).where(F.col("name_a") < F.col("name_b")).select(*born, "name_a", "name_b") \
        .distinct().where(one_typo(F.col("name_a"), F.col("name_b")))
    return pairs.join(names.toDF(*born, "name_a", "ids_a"), [*born, "name_a"]).join(
        names.toDF(*born, "name_b", "ids_b"), [*born, "name_b"]).select(*born, "name_a", "name_b", "ids_a", "ids_b")


def canonical_ids(people: DataFrame) -> DataFrame:
    """Map every id to the smallest id of the group of ids naming the same person.

    Two ids are linked when their folded names and complete birth dates are
    equal. Every id has exactly one folded name and birth date, so the
    linked groups are the classes of that match key and links are transitive
    by construction: one grouped aggregate finds every group, with no
    iteration and no pair expansion. Ids without a complete key map to
    themselves. The folded names are written once and read by every branch.
    """
    keyed = materialize(with_name_keys(people).select(
        "playerid", "nf", "nl", "birthyear", "birthmonth", "birthday"), "folded_names")
    complete = (F.col("nf").isNotNull() & F.col("nl").isNotNull() & F.col("birthyear").isNotNull()
                & F.col("birthmonth").isNotNull() & F.col("birthday").isNotNull())
    match = ["nf", "nl", "birthyear", "birthmonth", "birthday"]
    matched = keyed.where(complete)
    groups = matched.groupBy(*match).agg(F.min("playerid").alias("canonical_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    linked = matched.join(groups, on=match).select("playerid", "canonical_id", "group_size")
    alone = keyed.where(~complete).select(
        "playerid", F.col("playerid").alias("canonical_id"), F.lit(1).cast("bigint").alias("group_size"))
    return linked.unionByName(alone)


def name_search(people: DataFrame, text: str) -> DataFrame:
    """Players whose folded last name starts with the folded search text."""
    folded = fold_name(text)
    return with_name_keys(people).where(
        F.col("nl").isNotNull() & F.col("nl").startswith(folded)
    ).select("playerid", "namefirst", "namelast", "birthyear")


def debut_ages(people: DataFrame) -> DataFrame:
    """Age in whole years at debut, for players with a debut and a real birth date."""
    born = people.withColumn("birth_date", calendar_date("birthyear", "birthmonth", "birthday"))
    rows = born.where(F.col("birth_date").isNotNull() & F.col("debut").isNotNull())
    return rows.select("playerid", "birth_date", "debut",
                       whole_years_between("birth_date", "debut").alias("debut_age"))


def measures(people: DataFrame) -> DataFrame:
    """Parse free-text heights into inches and screen weights.

    ``74`` and ``74.5`` are inches, ``6-2`` is feet and inches; anything else
    gives NULL. Weights outside 100 to 400 pounds give NULL.
    """
    t = F.trim(F.col("height"))
    feet = F.regexp_extract(t, r"^([0-9]+)-([0-9]+)\z", 1)
    inches = F.regexp_extract(t, r"^([0-9]+)-([0-9]+)\z", 2)
    height_in = (F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?\z"), t.cast("double"))
                 .when(t.rlike(r"^[0-9]+-[0-9]+\z"),
                       12 * feet.cast("double") + inches.cast("double")))
    weight_lb = F.when(F.col("weight").between(100, 400), F.col("weight"))
    return people.select(
        "playerid", height_in.alias("height_in"), weight_lb.alias("weight_lb"),
        height_in.isNotNull().alias("height_ok"), weight_lb.isNotNull().alias("weight_ok"))


def validation_issues(people: DataFrame) -> DataFrame:
    """Biography rows with impossible dates, implausible measures or unknown hand codes.

    A NULL input raises no issue; codes compare exactly.
    """
    y, m, d = F.col("birthyear"), F.col("birthmonth"), F.col("birthday")
    checks = [
        ("bad_birth_date", y.isNotNull() & m.isNotNull() & d.isNotNull()
         & calendar_date(y, m, d).isNull()),
        ("death_before_birth", F.col("deathyear") < y),
        ("debut_after_finalgame", F.col("debut") > F.col("finalgame")),
        ("debut_before_age_14", (F.year("debut") - y) < 14),
        ("weight_out_of_range", (F.col("weight") < 100) | (F.col("weight") > 400)),
        ("height_not_inches", ~F.col("height").rlike(r"^[0-9]+\z")),
        ("bad_hand", (F.col("bats").isNotNull() & ~F.col("bats").isin("R", "L", "B"))
         | (F.col("throws").isNotNull() & ~F.col("throws").isin("R", "L"))),
    ]
    checks = [(name, F.coalesce(cond, F.lit(False))) for name, cond in checks]
    flagged = people.select("playerid", issue_list(checks).alias("issues"))
    return flagged.where(F.size("issues") > 0)


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def keyed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_people(read_source(spark, data_dir, "people"))


def run_clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_people(spark, data_dir)


def run_debut_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return debut_ages(keyed_people(spark, data_dir))


def run_duplicate_people_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_candidates(keyed_people(spark, data_dir))


def run_name_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_typos(keyed_people(spark, data_dir))


def run_canonical_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id mapping, written as a table and read back."""
    return materialize(canonical_ids(keyed_people(spark, data_dir)), "canonical_player_ids")


def run_player_name_search(spark: SparkSession, data_dir: str, text: str = " BÁR") -> DataFrame:
    return name_search(keyed_people(spark, data_dir), text)


def run_height_weight_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures(keyed_people(spark, data_dir))


def run_people_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_issues(keyed_people(spark, data_dir))


def run_players_without_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    batting = read_source(spark, data_dir, "batting").select("playerid")
    return keyed_people(spark, data_dir).join(batting, "playerid", "left_anti").select(
        "playerid", "namelast", "debut")


def run_orphan_batting_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting players without a biography row; aggregated before the anti join."""
    per_player = read_source(spark, data_dir, "batting").groupBy("playerid").agg(
        F.count(F.lit(1)).alias("rows"), F.min("yearid").alias("first_year"),
        F.max("yearid").alias("last_year"))
    people = read_source(spark, data_dir, "people").select("playerid")
    return per_player.join(people, "playerid", "left_anti")


def run_debut_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    spans = clean_stints(read_source(spark, data_dir, "batting")).groupBy("playerid").agg(
        F.min("yearid").alias("first_year"), F.max("yearid").alias("last_year"))
    bio = keyed_people(spark, data_dir).select(
        "playerid", F.year("debut").alias("debut_year"), F.year("finalgame").alias("final_year"))
    joined = bio.join(spans, "playerid")
    differs = (~F.col("debut_year").eqNullSafe(F.col("first_year"))
               | ~F.col("final_year").eqNullSafe(F.col("last_year")))
    return joined.where(differs).select("playerid", "first_year", "debut_year", "last_year",
                                        "final_year")


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

_PEOPLE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in PEOPLE_COLUMNS if c != "playerid")

CLEAN_PEOPLE_SQL = f"""
SELECT * FROM people
QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY {_PEOPLE_ORDER}) = 1
"""

_BIRTH = """CASE WHEN birthyear BETWEEN 1 AND 9999 AND birthmonth BETWEEN 1 AND 12
  AND birthday BETWEEN 1 AND day(last_day(make_date(birthyear, birthmonth, 1)))
  THEN make_date(birthyear, birthmonth, birthday) END"""

DEBUT_AGE_SQL = f"""
WITH p AS (SELECT *, {_BIRTH} AS birth_date FROM ({CLEAN_PEOPLE_SQL}))
SELECT playerid, birth_date, debut,
       CAST(year(debut) - year(birth_date)
            - CASE WHEN month(debut) < month(birth_date)
                     OR (month(debut) = month(birth_date) AND day(debut) < day(birth_date))
                   THEN 1 ELSE 0 END AS INTEGER) AS debut_age
FROM p WHERE birth_date IS NOT NULL AND debut IS NOT NULL
"""

_FOLDED = f"""
SELECT *, strip_accents(lower(trim(namefirst))) AS nf, strip_accents(lower(trim(namelast))) AS nl
FROM ({CLEAN_PEOPLE_SQL})
"""

DUPLICATE_PEOPLE_CANDIDATES_SQL = f"""
WITH k AS ({_FOLDED})
SELECT a.playerid AS playerid_a, b.playerid AS playerid_b, a.nf || ' ' || a.nl AS name_key,
       a.birthyear
FROM k a JOIN k b ON a.nf = b.nf AND a.nl = b.nl AND a.birthyear = b.birthyear
  AND a.birthmonth = b.birthmonth AND a.birthday = b.birthday
WHERE a.playerid < b.playerid
"""

NAME_TYPO_MATCHES_SQL = f"""
WITH n AS (
  SELECT birthyear, birthmonth, birthday, nf || ' ' || nl AS name, list_sort(list(DISTINCT playerid)) AS ids
  FROM ({_FOLDED}) WHERE nf IS NOT NULL AND nl IS NOT NULL AND birthyear IS NOT NULL
    AND birthmonth IS NOT NULL AND birthday IS NOT NULL
  GROUP BY ALL
),
p AS (
  SELECT a.birthyear, a.birthmonth, a.birthday, a.name AS name_a, b.name AS name_b, a.ids AS ids_a, b.ids AS ids_b,
         unnest(range(1, greatest(length(a.name), length(b.name)) + 1)) AS i
  FROM n a JOIN n b ON a.birthyear = b.birthyear AND a.birthmonth = b.birthmonth
    AND a.birthday = b.birthday AND a.name < b.name
),
q AS (
  SELECT *, substr(name_a, 1, i - 1) || substr(name_a, i + 1) AS short_a,
         substr(name_b, 1, i - 1) || substr(name_b, i + 1) AS short_b FROM p
)
SELECT DISTINCT birthyear, birthmonth, birthday, name_a, name_b, ids_a, ids_b FROM q
WHERE short_a = name_b OR short_b = name_a OR (short_a = short_b AND length(name_a) = length(name_b))
  OR substr(name_a, 1, i - 1) || substr(name_a, i + 1, 1) || substr(name_a, i, 1) || substr(name_a, i + 2) = name_b
"""

CANONICAL_PLAYER_IDS_SQL = f"""
WITH k AS ({_FOLDED}),
g AS (
  SELECT playerid,
         CASE WHEN nf IS NULL OR nl IS NULL OR birthyear IS NULL OR birthmonth IS NULL
                   OR birthday IS NULL THEN playerid
              ELSE min(playerid) OVER (PARTITION BY nf, nl, birthyear, birthmonth, birthday) END
           AS canonical_id
  FROM k
)
SELECT playerid, canonical_id, count(*) OVER (PARTITION BY canonical_id) AS group_size FROM g
"""

PLAYER_NAME_SEARCH_SQL = f"""
SELECT playerid, namefirst, namelast, birthyear FROM ({_FOLDED})
WHERE nl IS NOT NULL AND starts_with(nl, 'bar')
"""

HEIGHT_WEIGHT_NORMALIZE_SQL = f"""
WITH p AS (SELECT playerid, trim(height) AS t, weight FROM ({CLEAN_PEOPLE_SQL})),
h AS (
  SELECT playerid,
         CASE WHEN regexp_full_match(t, '[0-9]+(\\.[0-9]+)?') THEN CAST(t AS DOUBLE)
              WHEN regexp_full_match(t, '[0-9]+-[0-9]+')
                THEN 12 * CAST(split_part(t, '-', 1) AS DOUBLE) + CAST(split_part(t, '-', 2) AS DOUBLE)
         END AS height_in,
         CASE WHEN weight BETWEEN 100 AND 400 THEN weight END AS weight_lb
  FROM p
)
SELECT playerid, height_in, weight_lb, height_in IS NOT NULL AS height_ok,
       weight_lb IS NOT NULL AS weight_ok
FROM h
"""

PLAYERS_WITHOUT_BATTING_SQL = f"""
SELECT playerid, namelast, debut FROM ({CLEAN_PEOPLE_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM batting b WHERE b.playerid = p.playerid)
"""

ORPHAN_BATTING_PLAYERS_SQL = """
SELECT playerid, count(*) AS rows, min(yearid) AS first_year, max(yearid) AS last_year
FROM batting b WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.playerid = b.playerid)
GROUP BY playerid
"""

PEOPLE_VALIDATION_SQL = f"""
WITH p AS (SELECT *, {_BIRTH} AS bd FROM ({CLEAN_PEOPLE_SQL})),
i AS (
  SELECT playerid, list_filter([
    CASE WHEN birthyear IS NOT NULL AND birthmonth IS NOT NULL AND birthday IS NOT NULL
              AND bd IS NULL THEN 'bad_birth_date' END,
    CASE WHEN deathyear < birthyear THEN 'death_before_birth' END,
    CASE WHEN debut > finalgame THEN 'debut_after_finalgame' END,
    CASE WHEN year(debut) - birthyear < 14 THEN 'debut_before_age_14' END,
    CASE WHEN weight < 100 OR weight > 400 THEN 'weight_out_of_range' END,
    CASE WHEN NOT regexp_full_match(height, '[0-9]+') THEN 'height_not_inches' END,
    CASE WHEN (bats IS NOT NULL AND bats NOT IN ('R', 'L', 'B'))
           OR (throws IS NOT NULL AND throws NOT IN ('R', 'L')) THEN 'bad_hand' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM p
)
SELECT * FROM i WHERE len(issues) > 0
"""

DEBUT_CONSISTENCY_SQL = f"""
WITH s AS (
  SELECT playerid, min(yearid) AS first_year, max(yearid) AS last_year
  FROM (SELECT DISTINCT playerid, yearid FROM batting) GROUP BY playerid
),
p AS (SELECT playerid, year(debut) AS debut_year, year(finalgame) AS final_year
      FROM ({CLEAN_PEOPLE_SQL}))
SELECT playerid, first_year, debut_year, last_year, final_year
FROM p JOIN s USING (playerid)
WHERE debut_year IS DISTINCT FROM first_year OR final_year IS DISTINCT FROM last_year
"""
