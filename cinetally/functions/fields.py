"""Splitting delimited lines into fields, as JVM-side column expressions.

Two splitters exist because the jobs disagree on quotes: the catalog and rating
parsers honour CSV quoting, while the plain per-id counter splits at every comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field and the comma before it. It is either a quoted run ("..." with "" as an escaped
# quote) that ends at a comma or the end of the line, or any run of non-comma characters. A
# quote that does not open a field is an ordinary character. Possessive repeats keep long
# fields from using up the matcher's stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.when(line.startswith("﻿"), F.substr(line, F.lit(2))).otherwise(line)


def csv_fields(line: Column) -> Column:
    """Split a CSV line at commas outside quoted fields; fields keep their quotes.

    Lines without any quote (nearly all) take a plain split, which is several times
    cheaper than the quote-aware pattern.
    """
    return F.when(line.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
                  ).otherwise(F.split(line, ",", -1))


def plain_fields(line: Column) -> Column:
    """Split a line at every comma; quotes are ordinary characters."""
    return F.split(line, ",", -1)


def decode_field(raw: Column) -> Column:
    """Remove the quotes around a quoted field; doubled quotes become one.

    ``raw`` should be a plain column or array element: it is referenced several times.
    """
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substr(raw, F.lit(2), F.length(raw) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(raw)


def present(value: Column) -> Column:
    """Null for an empty field."""
    return F.nullif(value, F.lit(""))


def with_fields(rows: DataFrame, fields: Column, names: list, decode: bool = True) -> DataFrame:
    """Add one column per name holding that field (1-based position = list order).

    Missing and empty fields are null. The split and the decoding each run inside a
    one-row generator, so later filters and projections on the fields read them as
    plain columns instead of repeating the split and decode once per reference.
    """
    split = rows.select("*", F.explode(F.array(fields)).alias("__fields"))
    values = []
    for i, name in enumerate(names):
        raw = F.get(F.col("__fields"), i)
        values.append(present(decode_field(raw) if decode else raw).alias(name))
    decoded = split.select(*rows.columns, F.inline(F.array(F.struct(*values))))
    return decoded


def csv_quote(text: Column) -> Column:
    """Quote a value for a CSV-style report when it holds a comma or a quote."""
    needs = text.contains(",") | text.contains('"')
    return F.when(
        needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(text)
