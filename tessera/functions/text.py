"""Text helpers: CSV line splitting and number formatting, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field after its comma: a double-quoted field with doubled quotes inside,
# or a run of non-comma characters (possibly empty). Every match consumes its
# comma, so no match is empty; an empty match would make the scan skip the next
# character, which drops the field after an empty first field. Possessive repeats
# keep long quoted fields off the regex engine's stack.
_CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, unquoting quoted ones; empty fields are ''."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, 2147483647).substr(F.lit(1), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def csv_lines(content: Column) -> Column:
    """Lines of a text file, split on LF or CRLF."""
    return F.split(content, "\r?\n")


def thousands(count: Column) -> Column:
    """Whole number with comma thousands separators, e.g. '12,345'."""
    return F.format_number(count, 0)


def general_3(value: Column) -> Column:
    """Three significant digits in general format, trailing zeros and point removed."""
    s = F.format_string("%.3g", value)
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+(?=e|$)", "$1")
    return F.when(value.isNotNull(), F.regexp_replace(s, r"\.(?=e|$)", ""))


def fixed_2(value: Column) -> Column:
    """Two decimals, e.g. '12.35'."""
    return F.when(value.isNotNull(), F.format_string("%.2f", value))


def with_shortest_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the shortest round-trip text of double column ``source``.

    Laid out as Python's ``repr`` does: plain notation for decimal exponents -4 to
    15, else 'd.ddde-05'. Spark renders doubles with Java's exponent rules
    ('1.0E-4'), so the digits are taken from Spark's text and laid out again. The
    steps are separate projections so that each stays small enough for code
    generation.
    """
    tmp = [f"__{target}_{i}" for i in range(6)]
    s, digits, e, n, neg, _ = tmp
    v = F.col(source)
    body = F.regexp_replace(v.cast("string"), "^-", "")
    has_exp = body.contains("E")
    df = df.withColumns({
        neg: v.cast("string").startswith("-"),
        s: F.struct(
            F.when(has_exp, F.substring_index(body, "E", 1)).otherwise(body).alias("mant"),
            F.when(has_exp, F.substring_index(body, "E", -1).cast("int")).otherwise(F.lit(0)).alias("exp"),
        ),
    })
    mant = F.col(f"{s}.mant")
    int_part = F.substring_index(mant, ".", 1)
    frac_part = F.when(mant.contains("."), F.substring_index(mant, ".", -1)).otherwise(F.lit(""))
    all_digits = F.concat(int_part, frac_part)
    stripped = F.regexp_replace(all_digits, "^0+", "")
    df = df.withColumns({
        digits: F.regexp_replace(stripped, "0+$", ""),
        # decimal exponent of the first significant digit
        e: F.col(f"{s}.exp") + F.length(int_part) - 1 - (F.length(all_digits) - F.length(stripped)),
    })
    df = df.withColumn(n, F.length(F.col(digits)))
    d, ex, ln = F.col(digits), F.col(e), F.col(n)
    int_digits = F.rpad(d, F.greatest(ex + 1, ln), "0").substr(F.lit(1), ex + 1)
    frac_digits = F.when(ln > ex + 1, d.substr(ex + 2, ln))
    plain_large = F.concat(int_digits, F.lit("."), F.coalesce(frac_digits, F.lit("0")))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -ex - 1), d)
    mantissa = F.when(ln > 1, F.concat(d.substr(1, 1), F.lit("."), d.substr(F.lit(2), ln))).otherwise(d)
    exponent = F.abs(ex).cast("string")
    sci = F.concat(mantissa, F.lit("e"), F.when(ex < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(exponent, F.greatest(F.lit(2), F.length(exponent)), "0"))
    text = (
        F.when(ln == 0, F.lit("0.0"))
        .when((ex >= 0) & (ex < 16), plain_large)
        .when((ex < 0) & (ex >= -4), plain_small)
        .otherwise(sci)
    )
    special = (F.when(F.isnan(v), F.lit("nan"))
               .when(v == float("inf"), F.lit("inf"))
               .when(v == float("-inf"), F.lit("-inf")))
    signed = F.concat(F.when(F.col(neg), F.lit("-")).otherwise(F.lit("")), text)
    return df.withColumn(target, F.when(v.isNotNull(), F.coalesce(special, signed))).drop(*tmp)
