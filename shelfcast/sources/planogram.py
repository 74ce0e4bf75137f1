"""The raw price-list (planogram) export.

The export separates fields with commas but also writes the net price with a
decimal comma: ``20240105,4417,123456,12,49`` is price 12.49 and
``20240105,4417,123456,12`` a whole price. A good line therefore has four or five
comma-separated parts (three when the price is missing). The repair rewrites the
separators as ``;`` and keeps the price as one field; the ingest reads the
repaired lines into typed rows and quarantines lines with any other shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_sql, parse_raw_date
from shelfcast.functions.numbers import decimal_sql, parse_decimal, parse_whole, whole_sql

# A line holding this word is the export's header (it may repeat inside the file).
HEADER_MARKER = "stock_price_net"
# Characters stripped from both ends of a data line.
EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
PRICE_COLUMNS = ("source_stock_date", "location_id", "product_id", "stock_price_net")


def _stripped(line: Column) -> Column:
    return F.regexp_replace(line, EDGE_WHITESPACE, "")


def _parts(line: Column, sep: str = ",") -> Column:
    return F.split(_stripped(line), sep, -1)


def repaired_line(line: Column, sep: str = ",", new_sep: str = ";", marker: str = HEADER_MARKER,
                  price_parts: int = 5) -> Column:
    """The line with ``new_sep`` between fields and the decimal-comma price kept whole.

    A header line has every separator replaced and nothing else changed. Any other
    line is stripped and split; with exactly ``price_parts`` parts the last two are
    joined back by ``sep``, otherwise all parts are joined by ``new_sep``.
    """
    parts = _parts(line, sep)
    head = F.slice(parts, 1, price_parts - 2)
    price = F.array_join(F.slice(parts, price_parts - 1, 2), sep)
    rejoined = F.array_join(F.concat(head, F.array(price)), new_sep)
    return (F.when(line.contains(marker), F.translate(line, sep, new_sep))
            .when(F.size(parts) == price_parts, rejoined)
            .otherwise(F.array_join(parts, new_sep)))


def repair_delimiter(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """One repaired line per feed line, with its ``line_no``."""
    return feed.select("line_no", repaired_line(F.col(line_col)).alias("line"))


def _classified(feed: DataFrame) -> DataFrame:
    line = F.col("line")
    parts = _parts(line)
    return feed.select(
        "line_no",
        "line",
        line.contains(HEADER_MARKER).alias("_header"),
        (_stripped(line) == "").alias("_blank"),
        F.size(parts).cast("int").alias("_parts"),
        parts.alias("_fields"),
    )


def planogram_rows(feed: DataFrame) -> DataFrame:
    """Typed price rows: one per data line with three to five parts, repeats kept.

    The fields lie between commas: day, store and product, then the price, whose
    decimals are a field of their own. Unreadable values are null.
    """
    lines = _classified(feed).where(~F.col("_header") & ~F.col("_blank")
                                    & F.col("_parts").between(3, 5))
    fields = F.col("_fields")
    price_text = F.when(F.col("_parts") == 5, F.concat_ws(".", F.get(fields, 3), F.get(fields, 4))).otherwise(F.get(fields, 3))
    typed = F.struct(
        F.col("line_no"),
        parse_raw_date(F.get(fields, 0)).alias("source_stock_date"),
        parse_whole(F.get(fields, 1)).alias("location_id"),
        parse_whole(F.get(fields, 2)).alias("product_id"),
        parse_decimal(price_text).alias("stock_price_net"),
    )
    # The typed fields come out of a generator: the optimizer keeps later filters and
    # join keys on them above it instead of copying the parsing into each of them,
    # so every line is parsed once.
    return lines.select(F.inline(F.array(typed)))


def planogram_quarantine(feed: DataFrame) -> DataFrame:
    """Data lines that do not split into three to five parts, unstripped, with their part count."""
    lines = _classified(feed).where(~F.col("_header") & ~F.col("_blank")
                                    & ~F.col("_parts").between(3, 5))
    return lines.select("line_no", "line", F.col("_parts").alias("parts"))


def line_kinds(feed: DataFrame) -> DataFrame:
    """Each line's kind: 'header', 'blank', 'price' or 'quarantine'."""
    c = _classified(feed)
    kind = (F.when(F.col("_header"), "header").when(F.col("_blank"), "blank")
            .when(F.col("_parts").between(3, 5), "price").otherwise("quarantine"))
    return c.select("line_no", kind.alias("kind"))


# Reference SQL (DuckDB, over the table ``planogram_feed``) for the three price-list outputs.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
PLANOGRAM_LINES_SQL = f"""
plano_lines AS (
  SELECT line_no, line, trim(line, {_WS}) AS s,
         string_split(trim(line, {_WS}), ',') AS p,
         len(string_split(trim(line, {_WS}), ',')) AS n,
         contains(line, 'stock_price_net') AS is_header
  FROM planogram_feed),
plano_data AS (SELECT * FROM plano_lines WHERE NOT is_header AND s <> ''),
planogram_ingest AS (
  SELECT line_no,
         {day_sql('p[1]')} AS source_stock_date,
         {whole_sql('p[2]')} AS location_id,
         {whole_sql('p[3]')} AS product_id,
         {decimal_sql('price_text')} AS stock_price_net
  FROM (SELECT *, CASE WHEN n = 5 THEN p[4] || '.' || p[5] WHEN n = 4 THEN p[4] END AS price_text
        FROM plano_data WHERE n BETWEEN 3 AND 5) t)"""

REPAIR_DELIMITER_SQL = f"""
WITH {PLANOGRAM_LINES_SQL}
SELECT line_no,
       CASE WHEN is_header THEN replace(line, ',', ';')
            WHEN n = 5 THEN p[1] || ';' || p[2] || ';' || p[3] || ';' || p[4] || ',' || p[5]
            ELSE replace(s, ',', ';') END AS line
FROM plano_lines"""

PLANOGRAM_INGEST_SQL = f"WITH {PLANOGRAM_LINES_SQL}\nSELECT * FROM planogram_ingest"

PLANOGRAM_QUARANTINE_SQL = f"""
WITH {PLANOGRAM_LINES_SQL}
SELECT line_no, line, CAST(n AS INTEGER) AS parts FROM plano_data WHERE n < 3 OR n > 5"""
