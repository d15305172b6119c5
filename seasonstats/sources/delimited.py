"""Positional parsing of delivered CSV lines, entirely in Spark SQL expressions.

Deliveries arrive as text lines with the file path and line number. Line 1
of every file is a header and is skipped whatever its names: fields bind by
position. The rules:

* one trailing carriage return is stripped;
* lines split at commas outside double quotes; a quoted field may hold
  commas, and a doubled quote inside it stands for one quote;
* an empty field is NULL; any other text is kept exactly (``NA`` is a league);
* integer fields must be an optional minus and digits within int range,
  decimal fields an optional minus, digits and an optional point and digits,
  and dates a real calendar date written ``yyyy-MM-dd``.

A line that fails is rejected with the first failing check: ``field_count``,
then ``empty_key``, then ``bad_value``. Splitting uses a possessive regular
expression, so even junk lines of thousands of characters tokenize in
linear time inside the JVM, with no Python on the hot path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.schemas import COUNT_COLUMNS, PEOPLE_SCHEMA, STINT_COLUMNS
from seasonstats.session import materialize

# A field is a run of characters other than comma and quote, or a quoted
# section (which may run to the end of the line when it is never closed).
# The line is prefixed with a comma so every field match starts at one.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

# \z is the very end of a text; $ would also match before a last line end.
INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Layout:
    """Positional layout of one kind of delivered file."""

    kind: str
    path_marker: str
    columns: tuple[str, ...]
    types: tuple[str, ...]          # "string", "int", "double" or "date" per column
    key_positions: tuple[int, ...]  # fields that must be non-empty


BATTING_LAYOUT = Layout(
    kind="batting",
    path_marker="/batting/",
    columns=tuple(STINT_COLUMNS),
    types=tuple("int" if c in ("yearid", "stint", *COUNT_COLUMNS) else "string"
                for c in STINT_COLUMNS),
    key_positions=(0, 1),
)

_PEOPLE_TYPES = {"integer": "int", "string": "string", "double": "double", "date": "date"}

PEOPLE_LAYOUT = Layout(
    kind="people",
    path_marker="/people/",
    columns=tuple(PEOPLE_SCHEMA.names),
    types=tuple(_PEOPLE_TYPES[f.dataType.typeName()] for f in PEOPLE_SCHEMA.fields),
    key_positions=(0,),
)


def strip_cr(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def raw_fields(text: Column) -> Column:
    """Split a line into field texts, quotes still on (an array; a blank line has one field)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1)


def unquote(f: Column) -> Column:
    """Field value: a quoted field loses its outer quotes and its doubled quotes."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(text: Column) -> Column:
    """Split a line into unquoted field texts."""
    return F.transform(raw_fields(text), unquote)


def _valid(field: Column, type_name: str) -> Column:
    if type_name == "int":
        return field.rlike(INT_PATTERN) & field.try_cast("int").isNotNull()
    if type_name == "double":
        return field.rlike(DECIMAL_PATTERN)
    if type_name == "date":
        return field.rlike(DATE_PATTERN) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


def _all_valid(fields: list[Column], types: tuple[str, ...]) -> Column:
    """True when every typed field is empty or passes its type rule.

    One ``forall`` per type over that type's fields keeps the generated code
    small however many columns a layout has.
    """
    def rule(type_name: str):
        return lambda x: (x == "") | _valid(x, type_name)

    checks = []
    for type_name in ("int", "double", "date"):
        group = [f for f, t in zip(fields, types) if t == type_name]
        if group:
            checks.append(F.forall(F.array(*group), rule(type_name)))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def _typed(field: Column, type_name: str) -> Column:
    value = F.when(field != "", field)
    if type_name == "int":
        return value.try_cast("int")
    if type_name == "double":
        return value.try_cast("double")
    if type_name == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    return value


def _staged_fields(lines: DataFrame, width: int) -> DataFrame:
    """``path, line_no, text, _n`` and the first ``width`` unquoted fields ``_f0..``.

    The split runs once per line; missing fields are empty text.
    """
    split = lines.select("path", "line_no", strip_cr("line").alias("text")).select(
        "path", "line_no", "text", split_fields(F.col("text")).alias("_raw"))
    return split.select(
        "path", "line_no", "text", F.size("_raw").alias("_n"),
        *[F.coalesce(F.get(F.col("_raw"), F.lit(i)), F.lit("")).alias(f"_f{i}")
          for i in range(width)])


def _verdict(layout: Layout) -> Column:
    """The reject reason of a staged line under ``layout``, NULL when accepted."""
    n = len(layout.columns)
    f = [F.col(f"_f{i}") for i in range(n)]
    empty_key = F.greatest(*[(f[i] == "") for i in layout.key_positions]) \
        if len(layout.key_positions) > 1 else (f[layout.key_positions[0]] == "")
    return (F.when(F.col("_n") != n, F.lit("field_count"))
            .when(empty_key, F.lit("empty_key"))
            .when(~_all_valid(f, layout.types), F.lit("bad_value")))


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse data lines of one layout: ``path, line_no, text, reason`` plus typed fields.

    ``reason`` is NULL for an accepted line. ``lines`` must already exclude
    headers. Typed fields are NULL on rejected lines. The work runs in
    stages (split, fields, verdict, types) so that the split and the verdict
    are each computed once per line.
    """
    n = len(layout.columns)
    judged = _staged_fields(lines, n).withColumn("reason", _verdict(layout))
    ok = F.col("reason").isNull()
    typed = [F.when(ok, _typed(F.col(f"_f{i}"), t)).alias(c)
             for i, (c, t) in enumerate(zip(layout.columns, layout.types))]
    return judged.select("path", "line_no", "text", "reason", *typed)


def judge_lines(lines: DataFrame, layouts: list[Layout], fallback: Layout | None = None) -> DataFrame:
    """One pass over mixed delivered lines: ``path, line_no, kind, text, reason``.

    Each data line is judged under the layout whose path marker its path
    contains (or ``fallback``); lines of no layout get a NULL kind. Line 1
    of every file is left out. The split runs once per line whatever the
    number of layouts.
    """
    body = lines.where(F.col("line_no") != 1)
    staged = _staged_fields(body, max(len(x.columns) for x in layouts))
    kind = None
    reason = None
    for layout in layouts:
        hit = F.col("path").contains(layout.path_marker)
        kind = F.when(hit, F.lit(layout.kind)) if kind is None else kind.when(hit, F.lit(layout.kind))
        reason = (F.when(hit, _verdict(layout)) if reason is None
                  else reason.when(hit, _verdict(layout)))
    if fallback is not None:
        kind = kind.otherwise(F.lit(fallback.kind))
        reason = reason.otherwise(_verdict(fallback))
    return staged.select("path", "line_no", kind.alias("kind"), "text", reason.alias("reason"))


def data_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of this layout's files other than line 1 (the header)."""
    return lines.where(F.col("path").contains(layout.path_marker) & (F.col("line_no") != 1))


def keep_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Written as an explode of a zero- or one-element array rather than a
    filter: Spark pushes filters down through projections, which would
    evaluate the line verdict twice. A generator is a barrier to that pushdown.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    one = F.filter(F.array(F.struct(*cols)), lambda _: condition)
    return df.select(F.explode(one).alias("_kept")).select("_kept.*")


def accepted_rows(parsed: DataFrame, layout: Layout, keep_origin: bool = False) -> DataFrame:
    cols = (["path", "line_no"] if keep_origin else []) + list(layout.columns)
    return keep_where(parsed, F.col("reason").isNull(), cols)


def rejected_rows(parsed: DataFrame, layout: Layout) -> DataFrame:
    return keep_where(parsed, F.col("reason").isNotNull(), [
        "path", "line_no", F.lit(layout.kind).alias("kind"), "reason", F.col("text").alias("line")])


def header_style(first_line: Column) -> Column:
    """``camel``, ``snake`` or ``other`` from a header line, ignoring a byte-order mark."""
    h = F.regexp_replace(first_line, "^\ufeff", "")
    return (F.when(h.startswith("playerID"), F.lit("camel"))
            .when(h.startswith("player_id"), F.lit("snake")).otherwise(F.lit("other")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of delivered text files: ``path, line_no, line``, blank ones included.

    ``path`` is a file or a folder, whose subfolders are read too.
    Large files are read in parts by several tasks. A line's number is its
    place in its part plus the lines of the parts before it, so no task has
    to see a whole file.
    """
    parts = materialize(
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_part"),
            F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")), "delivered_lines")
    sizes = parts.groupBy("path", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return parts.join(starts, ["path", "_part"]).select(
        "path", (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def read_positional_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Load delivered files from storage by field position; the result is that of ``parse_lines``.

    Line 1 of every file is a header. Blank lines are kept and rejected.
    """
    return parse_lines(read_lines(spark, path).where(F.col("line_no") != 1), layout)
