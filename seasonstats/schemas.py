"""Declared schemas, keys and column groups of the season tables.

Every reader in the package binds data to these schemas instead of inferring
types, so a job fails early when a delivery drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 batting counts in delivery order: G, AB, R, H, 2B, 3B, HR, RBI, SB,
# CS, BB, SO, IBB, HBP, SH, SF, GIDP.
COUNT_COLUMNS = [
    "games", "ab", "runs", "hits", "doubles", "triples", "hr", "rbi", "sb",
    "cs", "bb", "so", "ibb", "hbp", "sh", "sf", "gidp",
]

# A stint row: one player's spell with one team within a season.
STINT_COLUMNS = ["playerid", "yearid", "stint", "teamid", "lgid", *COUNT_COLUMNS]
STINT_KEY = ["playerid", "yearid", "stint"]

# The keyed season table keeps one stint row per player and season.
SEASON_KEY = ["playerid", "yearid"]

# Rate columns declared on the season table. ops and ops_plus are filled only
# by the complete metrics job.
RATE_COLUMNS = ["batting_avg", "obp", "slg", "ops", "ops_plus"]
SEASON_COLUMNS = [*STINT_COLUMNS, *RATE_COLUMNS]

_INT_FIELDS = {"yearid", "stint", *COUNT_COLUMNS}

STINT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in _INT_FIELDS else T.StringType())
        for c in STINT_COLUMNS
    ]
)

SEASON_SCHEMA = T.StructType(
    [*STINT_SCHEMA.fields, *[T.StructField(c, T.DoubleType()) for c in RATE_COLUMNS]]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("revised_at", T.TimestampType()),
        *STINT_SCHEMA.fields,
    ]
)
REVISION_COLUMNS = [f.name for f in REVISION_SCHEMA.fields]

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("playerid", T.StringType()),
        T.StructField("birthyear", T.IntegerType()),
        T.StructField("birthmonth", T.IntegerType()),
        T.StructField("birthday", T.IntegerType()),
        T.StructField("birthcountry", T.StringType()),
        T.StructField("birthstate", T.StringType()),
        T.StructField("birthcity", T.StringType()),
        T.StructField("deathyear", T.IntegerType()),
        T.StructField("deathmonth", T.IntegerType()),
        T.StructField("deathday", T.IntegerType()),
        T.StructField("deathcountry", T.StringType()),
        T.StructField("deathstate", T.StringType()),
        T.StructField("deathcity", T.StringType()),
        T.StructField("namefirst", T.StringType()),
        T.StructField("namelast", T.StringType()),
        T.StructField("namegiven", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("height", T.StringType()),
        T.StructField("bats", T.StringType()),
        T.StructField("throws", T.StringType()),
        T.StructField("debut", T.DateType()),
        T.StructField("finalgame", T.DateType()),
        T.StructField("retroid", T.StringType()),
        T.StructField("bbrefid", T.StringType()),
    ]
)
PEOPLE_COLUMNS = [f.name for f in PEOPLE_SCHEMA.fields]
PEOPLE_KEY = ["playerid"]

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Lines that a loader rejected, with the reason.
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("yearid", T.IntegerType()),
        T.StructField("lgid", T.StringType()),
        T.StructField("teamid", T.StringType()),
        T.StructField("franchid", T.StringType()),
        T.StructField("divid", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("g", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("l", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("park", T.StringType()),
    ]
)

FRANCHISES_SCHEMA = T.StructType(
    [
        T.StructField("franchid", T.StringType()),
        T.StructField("franchname", T.StringType()),
        T.StructField("active", T.StringType()),
        T.StructField("naassoc", T.StringType()),
    ]
)

PARK_FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("yearid", T.IntegerType()),
        T.StructField("teamid", T.StringType()),
        T.StructField("bpf", T.IntegerType()),
        T.StructField("ppf", T.IntegerType()),
    ]
)

# Source table name -> declared schema.
SOURCE_SCHEMAS = {
    "batting": STINT_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "batting_revisions": REVISION_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "franchises": FRANCHISES_SCHEMA,
    "park_factors": PARK_FACTORS_SCHEMA,
}

# The header the season CSV export writes: the delivery header plus the three
# filled rates.
DELIVERY_HEADER = (
    "playerID,yearID,stint,teamID,lgID,G,AB,R,H,2B,3B,HR,RBI,SB,CS,BB,SO,IBB,HBP,SH,SF,GIDP"
)
EXPORT_HEADER = DELIVERY_HEADER + ",BA,OBP,SLG"

# First season in which sacrifice flies count in on-base percentage.
SACRIFICE_FLY_ERA = 1954
