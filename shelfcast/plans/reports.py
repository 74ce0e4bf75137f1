"""Reference SQL (DuckDB, over the raw tables) of the analysts' reports."""

from __future__ import annotations

from shelfcast.plans.cleaning import CLEANED_FEEDS_SQL

WEEKLY_STORE_SALES_SQL = f"""WITH {CLEANED_FEEDS_SQL}
SELECT StoreNo, IDX, CAST(isoyear(DateNo) AS INTEGER) AS iso_year, CAST(week(DateNo) AS INTEGER) AS iso_week,
       round(sum(Sales), 4) AS units, round(sum(SalesValue) FILTER (WHERE NOT isnan(SalesValue)), 4) AS value
FROM clean_sales GROUP BY ALL"""

STOCK_OUT_LOST_UNITS_SQL = f"""WITH {CLEANED_FEEDS_SQL},
sold_days AS (SELECT StoreNo, IDX, DateNo, sum(Sales) AS sold FROM clean_sales GROUP BY ALL),
events AS (SELECT DISTINCT StoreNo, IDX, DateNo FROM clean_out_of_stock),
usual_units AS (
  SELECT StoreNo, IDX, avg(sold) AS usual FROM sold_days ANTI JOIN events USING (StoreNo, IDX, DateNo) GROUP BY ALL)
SELECT StoreNo, IDX, DateNo, coalesce(sold, 0) AS sold, usual,
       CASE WHEN usual IS NOT NULL THEN greatest(usual - coalesce(sold, 0), 0) END AS lost
FROM events LEFT JOIN sold_days USING (StoreNo, IDX, DateNo) LEFT JOIN usual_units USING (StoreNo, IDX)"""

PROMOTION_UPLIFT_SQL = f"""WITH {CLEANED_FEEDS_SQL},
usual_units AS (SELECT IDX, avg(Sales) AS usual FROM clean_sales WHERE ID IS NULL GROUP BY IDX),
campaigns AS (SELECT DISTINCT ID, ID_Promo FROM clean_promotions),
totals AS (
  SELECT ID_Promo, count(*) AS sales_rows, count(*) FILTER (WHERE usual IS NULL) AS unrated_rows,
         coalesce(sum(Sales) FILTER (WHERE usual IS NOT NULL), 0) AS units, coalesce(sum(usual), 0) AS expected_units
  FROM clean_sales JOIN campaigns USING (ID) LEFT JOIN usual_units USING (IDX) GROUP BY ID_Promo)
SELECT *, CASE WHEN expected_units > 0 THEN units / expected_units END AS uplift FROM totals"""

SALES_WITH_LAST_PRICE_SQL = f"""WITH {CLEANED_FEEDS_SQL},
listed AS (
  SELECT location_id AS StoreNo, product_id AS IDX, source_stock_date AS price_date,
         arg_max(stock_price_net, line_no) AS stock_price_net
  FROM planogram_ingest
  WHERE source_stock_date IS NOT NULL AND location_id IS NOT NULL AND stock_price_net IS NOT NULL
    AND product_id IN (SELECT IDX FROM allowed)
  GROUP BY ALL)
SELECT s.*, p.price_date, p.stock_price_net
FROM clean_sales s ASOF LEFT JOIN listed p
  ON s.StoreNo = p.StoreNo AND s.IDX = p.IDX AND s.DateNo >= p.price_date"""

STOCK_OUT_SPELLS_SQL = f"""WITH lost_units AS ({STOCK_OUT_LOST_UNITS_SQL}),
marked AS (
  SELECT *, lag(DateNo) OVER (PARTITION BY StoreNo, IDX ORDER BY DateNo) IS DISTINCT FROM DateNo - 1 AS new FROM lost_units),
numbered AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY StoreNo, IDX ORDER BY DateNo) AS spell FROM marked)
SELECT StoreNo, IDX, min(DateNo) AS first_day, max(DateNo) AS last_day, count(*) AS days, sum(lost) AS lost
FROM numbered GROUP BY StoreNo, IDX, spell"""

PROMOTIONS_ON_SALE_DAY_SQL = f"""WITH {CLEANED_FEEDS_SQL},
running AS (
  SELECT s.IDX, s.DateNo, count(DISTINCT p.ID_Promo) AS campaigns, max(p.discount_percent) FILTER (WHERE NOT isnan(p.discount_percent)) AS best_discount
  FROM (SELECT DISTINCT IDX, DateNo FROM clean_sales) s
  JOIN promotions p ON p.IDX = s.IDX AND s.DateNo BETWEEN p.DateStart AND p.DateEnd AND p.ID_Promo IS NOT NULL
  GROUP BY ALL)
SELECT s.*, coalesce(campaigns, 0) AS campaigns, best_discount FROM clean_sales s LEFT JOIN running USING (IDX, DateNo)"""

INTERMITTENT_DEMAND_SQL = f"""WITH {CLEANED_FEEDS_SQL},
sold AS (
  SELECT StoreNo, IDX, CAST(date_trunc('week', DateNo) AS DATE) AS week, round(sum(Sales), 4) AS units
  FROM clean_sales GROUP BY ALL HAVING round(sum(Sales), 4) > 0),
weeks AS (
  SELECT StoreNo, IDX, CAST(unnest(range(CAST(min(week) AS TIMESTAMP), (SELECT max(DateNo) + 1 FROM clean_sales)::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week
  FROM sold GROUP BY StoreNo, IDX),
listed AS (
  SELECT StoreNo, IDX, count(*) AS weeks, count(units) AS weeks_sold,
         list(CAST(units IS NOT NULL AS INTEGER)::DOUBLE ORDER BY week) AS flags, list(units ORDER BY week) FILTER (WHERE units IS NOT NULL) AS sizes
  FROM weeks LEFT JOIN sold USING (StoreNo, IDX, week) GROUP BY ALL),
means AS (
  SELECT StoreNo, IDX, weeks, weeks_sold, list_reduce(flags, lambda s, y: s + CAST(0.1 AS DOUBLE) * (y - s)) AS share,
         list_reduce(sizes, lambda s, y: s + CAST(0.1 AS DOUBLE) * (y - s)) AS size
  FROM listed)
SELECT *, share * size AS weekly_units FROM means"""

PRICE_RESPONSE_SQL = f"""WITH {CLEANED_FEEDS_SQL},
days AS (
  SELECT IDX, round(sum(Sales), 4) AS units, round(sum(SalesValue), 4) AS value
  FROM clean_sales GROUP BY StoreNo, IDX, DateNo HAVING bool_and(SalesValue IS NOT NULL AND NOT isnan(SalesValue))),
priced AS (SELECT *, value / units AS price FROM days WHERE units > 0 AND value > 0)
SELECT IDX, count(*) AS store_days, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN max(price) >= 1.01 * min(price) THEN regr_slope(ln(units), ln(price)) END AS elasticity
FROM priced GROUP BY IDX"""

PRODUCTS_SOLD_TOGETHER_SQL = f"""WITH {CLEANED_FEEDS_SQL},
items AS (SELECT DISTINCT StoreNo, DateNo, IDX FROM clean_sales WHERE Sales > 0),
everything AS (SELECT count(DISTINCT (StoreNo, DateNo)) AS n FROM items),
held AS (SELECT IDX, count(*) AS baskets FROM items GROUP BY IDX),
pairs AS (
  SELECT a.IDX AS IDX_a, b.IDX AS IDX_b, count(*) AS together
  FROM items a JOIN items b ON a.StoreNo = b.StoreNo AND a.DateNo = b.DateNo AND a.IDX < b.IDX GROUP BY ALL)
SELECT IDX_a, IDX_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b, CAST(together AS DOUBLE) * n / (a.baskets * b.baskets) AS lift
FROM pairs JOIN held a ON a.IDX = IDX_a JOIN held b ON b.IDX = IDX_b, everything WHERE together * 1000 >= n"""

DAILY_DEMAND_HISTORY_SQL = f"""WITH priced AS ({SALES_WITH_LAST_PRICE_SQL}),
stock_outs AS (WITH {CLEANED_FEEDS_SQL} SELECT DISTINCT StoreNo, IDX, DateNo FROM clean_out_of_stock),
days AS (
  SELECT StoreNo, IDX, DateNo, sum(Sales) AS sold, CAST(count(ID) > 0 AS INTEGER) AS promo, any_value(stock_price_net) AS stock_price_net
  FROM priced GROUP BY ALL)
SELECT d.StoreNo, d.IDX, d.DateNo, round(sold, 4) AS units, promo, CAST(o.DateNo IS NOT NULL AS INTEGER) AS OOS, stock_price_net,
       round(coalesce((SELECT sum(sold) FROM days b WHERE b.StoreNo = d.StoreNo AND b.IDX = d.IDX
                       AND b.DateNo BETWEEN d.DateNo - 7 AND d.DateNo - 1), 0), 4) AS units_7,
       round(coalesce((SELECT sum(sold) FROM days b WHERE b.StoreNo = d.StoreNo AND b.IDX = d.IDX
                       AND b.DateNo BETWEEN d.DateNo - 28 AND d.DateNo - 1), 0), 4) AS units_28,
       (SELECT max(DateNo) FROM days b WHERE b.StoreNo = d.StoreNo AND b.IDX = d.IDX AND b.DateNo < d.DateNo) AS last_day,
       CAST(isodow(d.DateNo) - 1 AS INTEGER) AS dow
FROM days d LEFT JOIN stock_outs o USING (StoreNo, IDX, DateNo)"""
