"""Blanking out personal data in free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.privacy import PHI_VALUE_PATTERNS

#: Notes write record numbers more freely than other columns, as in "MRN: 00482917".
NOTE_PATTERNS = PHI_VALUE_PATTERNS + [("mrn_in_notes", r"\b(MRN|mrn|MR|mr)[:\s#]*\d{6,12}\b")]
MARK = "[PHI]"


def _matches(text: Column, pattern: str) -> Column:
    """Start and end (characters, end excluded) of each match of ``pattern``, from left to right."""
    rule = F.lit(pattern)
    # The texts between matches and the matches themselves follow each other, so their lengths give the places.
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, rule, F.lit(0)), F.length).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def walk(so_far: Column, step: Column) -> Column:
        begin = so_far["at"] + step["gap"]
        end = begin + F.coalesce(step["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"))
        # The text after the last match has no match of its own.
        found = F.when(step["hit"].isNull(), so_far["found"]).otherwise(F.array_append(so_far["found"], span))
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(steps, start, walk, lambda done: done["found"])
    return F.when(F.regexp_like(text, rule), found).otherwise(start["found"])


def redact(rows: DataFrame, column: str, patterns=NOTE_PATTERNS) -> DataFrame:
    """``rows`` with ``redacted`` (the text of ``column`` without personal data) and ``redactions`` (how many places).

    All patterns are searched in the original text. Matches that overlap or touch become one
    ``[PHI]``; everything else stays as it is. NULL stays NULL, with no redactions.
    """
    text = F.col(column)
    spans = F.array_sort(F.flatten(F.array(*[_matches(text, pattern) for _, pattern in patterns])))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def join(so_far: Column, span: Column) -> Column:
        new = (F.size(so_far["parts"]) == 0) | (span["start"] > so_far["end"])
        before = F.substring(text, so_far["end"] + 1, span["start"] - so_far["end"])
        parts = F.when(new, F.array_append(so_far["parts"], F.concat(before, F.lit(MARK)))).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["end"], span["end"]).alias("end"), parts.alias("parts"))

    # Every pattern needs a digit or an @, so most texts skip the search.
    suspect = rows.withColumn("_spans", F.when(F.regexp_like(text, F.lit("[0-9@]")), spans))
    merged = suspect.withColumn("_merged", F.when(F.size("_spans") > 0, F.aggregate("_spans", start, join)))
    rest = F.substring(text, F.col("_merged.end") + 1, F.length(text))
    return merged.withColumns({
        "redacted": F.when(F.col("_merged").isNull(), text).otherwise(F.concat(F.array_join("_merged.parts", ""), rest)),
        "redactions": F.coalesce(F.size("_merged.parts"), F.lit(0)),
    }).drop("_spans", "_merged")


def redact_notes(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Redacted ``notes`` of several tables (name to rows and id column); rows without notes are left out."""
    parts = [
        redact(rows.where("notes IS NOT NULL").select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"), "notes"), "notes")
        for name, (rows, key) in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "record_id", F.col("redacted").alias("redacted_notes"), "redactions")
