"""DuckDB SQL stating what some jobs return, over views named after the tables.

Used by the tests as an independent statement of each result.  Every query
reads ``listings`` through ``L``, which turns NaN measures into NULL as the
jobs do.
"""

_L = """L AS (SELECT * REPLACE (
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    CASE WHEN isnan(km_driven) THEN NULL ELSE km_driven END AS km_driven,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age) FROM listings)"""

CATALOGUE_OVERVIEW_SQL = f"""WITH {_L}
SELECT count(*)::BIGINT AS listing_count, avg(price) AS mean_price,
       count(DISTINCT cluster)::BIGINT AS segment_count, count(DISTINCT brand)::BIGINT AS brand_count,
       avg(age) AS mean_age FROM L"""

MARKET_KPIS_SQL = f"""WITH {_L}
SELECT count(*)::BIGINT AS listing_count, avg(price) AS mean_price, median(price) AS median_price,
       coalesce(sum(price), 0) AS total_price, avg(km_driven) AS mean_km, avg(age) AS mean_age FROM L"""

TOP_BRANDS_SQL = f"""WITH {_L}
SELECT brand, count(*)::BIGINT AS listing_count,
       (row_number() OVER (ORDER BY count(*) DESC, brand))::INT AS rank
FROM L WHERE brand IS NOT NULL GROUP BY brand ORDER BY rank LIMIT 10"""

TOP_LOCATIONS_SQL = f"""WITH {_L}
SELECT location, count(*)::BIGINT AS listing_count,
       (row_number() OVER (ORDER BY count(*) DESC, location))::INT AS rank
FROM L WHERE location IS NOT NULL GROUP BY location ORDER BY rank LIMIT 15"""

TOP_BRANDS_BY_PRICE_SQL = f"""WITH {_L}
SELECT brand, avg(price) AS mean_price,
       (row_number() OVER (ORDER BY avg(price) DESC, brand))::INT AS rank
FROM L WHERE brand IS NOT NULL GROUP BY brand HAVING avg(price) IS NOT NULL ORDER BY rank LIMIT 15"""

BRAND_STATS_SQL = f"""WITH {_L}
SELECT brand, count(*)::BIGINT AS listing_count, avg(price) AS mean_price, avg(km_driven) AS mean_km,
       avg(age) AS mean_age
FROM L WHERE brand IS NOT NULL GROUP BY brand ORDER BY listing_count DESC, brand LIMIT 10"""

BRAND_LEADERBOARD_SQL = f"""WITH {_L}
SELECT (row_number() OVER (ORDER BY count(*) DESC, brand))::INT AS rank, brand,
       count(*)::BIGINT AS listing_count, 100.0 * count(*) / (SELECT count(*) FROM L) AS percent,
       avg(price) AS mean_price
FROM L WHERE brand IS NOT NULL GROUP BY brand ORDER BY rank LIMIT 10"""

SEGMENT_DISTRIBUTION_SQL = f"""WITH {_L}
SELECT g.cluster, s.cluster_name, g.listing_count, g.percent, g.mean_price FROM (
  SELECT cluster, count(*)::BIGINT AS listing_count, 100.0 * count(*) / (SELECT count(*) FROM L) AS percent,
         avg(price) AS mean_price FROM L WHERE cluster IS NOT NULL GROUP BY cluster) g
LEFT JOIN segment_labels s USING (cluster) ORDER BY g.cluster"""

SEGMENT_PRICE_STATS_SQL = f"""WITH {_L}
SELECT g.cluster, s.cluster_name, g.listing_count, g.mean_price, g.min_price, g.max_price, g.median_price FROM (
  SELECT cluster, count(*)::BIGINT AS listing_count, avg(price) AS mean_price, min(price) AS min_price,
         max(price) AS max_price, median(price) AS median_price
  FROM L WHERE cluster IS NOT NULL GROUP BY cluster) g
LEFT JOIN segment_labels s USING (cluster)"""

SEGMENT_PROFILE_SQL = f"""WITH {_L}
SELECT s.cluster, s.cluster_name, count(l.listing_id)::BIGINT AS listing_count, avg(l.price) AS mean_price,
       avg(l.km_driven) AS mean_km, avg(l.age) AS mean_age
FROM segment_labels s LEFT JOIN L l ON l.cluster = s.cluster GROUP BY s.cluster, s.cluster_name"""

PRICE_BANDS_SQL = f"""WITH {_L}, b(i, band, lo, hi) AS (VALUES (0, '<10M', 0.0, 10.0), (1, '10-20M', 10.0, 20.0),
  (2, '20-30M', 20.0, 30.0), (3, '30-50M', 30.0, 50.0), (4, '50-100M', 50.0, 100.0), (5, '>100M', 100.0, 500.0))
SELECT band, lo, hi, count(l.listing_id)::BIGINT AS listing_count
FROM b LEFT JOIN L l ON l.price > b.lo AND l.price <= b.hi GROUP BY i, band, lo, hi ORDER BY i"""

KM_BANDS_SQL = f"""WITH {_L}, b(i, band, lo, hi) AS (VALUES (0, '<5K', 0.0, 5000.0), (1, '5-10K', 5000.0, 10000.0),
  (2, '10-20K', 10000.0, 20000.0), (3, '20-50K', 20000.0, 50000.0), (4, '50-100K', 50000.0, 100000.0),
  (5, '>100K', 100000.0, 1000000.0))
SELECT band, lo, hi, count(l.listing_id)::BIGINT AS listing_count
FROM b LEFT JOIN L l ON l.km_driven > b.lo AND l.km_driven <= b.hi GROUP BY i, band, lo, hi ORDER BY i"""

RANGE_BOUNDS_SQL = f"""WITH {_L}
SELECT min(price) AS price_lo, max(price) AS price_hi,
       CASE WHEN max(km_driven) IS NOT NULL THEN 0.0 END AS km_lo, max(km_driven) AS km_hi,
       CASE WHEN max(age) IS NOT NULL THEN 0.0 END AS age_lo, max(age) AS age_hi FROM L"""

NEWEST_LISTINGS_SQL = f"""WITH {_L}
SELECT listing_id, age, (row_number() OVER (ORDER BY age ASC NULLS LAST, listing_id))::INT AS position
FROM L ORDER BY position LIMIT 9"""

SEGMENT_EXAMPLES_SQL = f"""WITH {_L}
SELECT cluster, listing_id, position::INT AS position FROM (
  SELECT cluster, listing_id, row_number() OVER (PARTITION BY cluster ORDER BY listing_id) AS position
  FROM L WHERE cluster IS NOT NULL) WHERE position <= 3"""

FILTER_VALUES_SQL = f"""WITH {_L} SELECT listing_id FROM L WHERE brand IN ('Kaito', 'Yoshida')"""

FILTER_RANGE_SQL = f"""WITH {_L} SELECT listing_id FROM L WHERE price BETWEEN 10.0 AND 50.0"""

FILTER_ENGINE_CAPACITY_SQL = f"""WITH {_L}
SELECT listing_id FROM L WHERE CAST(engine_capacity_num AS VARCHAR) IN ('110', '125')"""

FILTER_LISTINGS_SQL = f"""WITH {_L}
SELECT listing_id FROM L WHERE vehicle_type_display = 'Tay ga' AND price BETWEEN 10.0 AND 60.0"""

BROWSE_LISTINGS_SQL = f"""WITH {_L}
SELECT listing_id, (row_number() OVER (ORDER BY listing_id))::INT AS position
FROM L WHERE vehicle_type_display = 'Tay ga' AND price BETWEEN 10.0 AND 60.0 ORDER BY listing_id LIMIT 50"""

KEEP_TOP_BRANDS_SQL = f"""WITH {_L}, t AS (
  SELECT brand FROM L WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10)
SELECT listing_id, brand FROM L WHERE brand IN (SELECT brand FROM t)"""

DEPENDENT_MODELS_SQL = f"""WITH {_L}
SELECT DISTINCT model FROM L WHERE brand IN ('Kaito', 'Yoshida') AND model IS NOT NULL"""

ATTACH_SEGMENT_LABELS_SQL = f"""WITH {_L}
SELECT l.listing_id, l.cluster, s.cluster_name FROM L l LEFT JOIN segment_labels s ON l.cluster = s.cluster"""

ATTACH_LISTING_COLUMNS_SQL = f"""WITH {_L}
SELECT v.view_id, v.listing_id, l.brand, l.model, l.price, l.km_driven, l.age, l.location
FROM detail_views v JOIN L l USING (listing_id)"""

DESCRIBE_NUMERIC_SQL = f"""WITH {_L}, v AS (
  SELECT 'price' AS column_name, price AS x FROM L UNION ALL
  SELECT 'km_driven', km_driven FROM L UNION ALL SELECT 'age', age FROM L)
SELECT column_name, count(x)::BIGINT AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max FROM v GROUP BY column_name"""

BOX_STATS_SQL = f"""WITH {_L}, q AS (
  SELECT cluster, count(*)::BIGINT AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3
  FROM L WHERE cluster IS NOT NULL AND price IS NOT NULL GROUP BY cluster)
SELECT q.cluster, q.n, q.q1, q.median, q.q3,
       least(min(CASE WHEN l.price >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.price END), q.q1) AS lower_whisker,
       greatest(max(CASE WHEN l.price <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.price END), q.q3) AS upper_whisker
FROM q JOIN L l ON l.cluster = q.cluster AND l.price IS NOT NULL
GROUP BY q.cluster, q.n, q.q1, q.median, q.q3"""

QUERY_SQL = {
    "catalogue_overview": CATALOGUE_OVERVIEW_SQL,
    "market_kpis": MARKET_KPIS_SQL,
    "top_brands": TOP_BRANDS_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "top_brands_by_price": TOP_BRANDS_BY_PRICE_SQL,
    "brand_stats": BRAND_STATS_SQL,
    "brand_leaderboard": BRAND_LEADERBOARD_SQL,
    "segment_distribution": SEGMENT_DISTRIBUTION_SQL,
    "segment_price_stats": SEGMENT_PRICE_STATS_SQL,
    "segment_profile": SEGMENT_PROFILE_SQL,
    "price_bands": PRICE_BANDS_SQL,
    "km_bands": KM_BANDS_SQL,
    "range_bounds": RANGE_BOUNDS_SQL,
    "newest_listings": NEWEST_LISTINGS_SQL,
    "segment_examples": SEGMENT_EXAMPLES_SQL,
    "filter_values": FILTER_VALUES_SQL,
    "filter_range": FILTER_RANGE_SQL,
    "filter_engine_capacity": FILTER_ENGINE_CAPACITY_SQL,
    "filter_listings": FILTER_LISTINGS_SQL,
    "browse_listings": BROWSE_LISTINGS_SQL,
    "keep_top_brands": KEEP_TOP_BRANDS_SQL,
    "dependent_models": DEPENDENT_MODELS_SQL,
    "attach_segment_labels": ATTACH_SEGMENT_LABELS_SQL,
    "attach_listing_columns": ATTACH_LISTING_COLUMNS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "box_stats": BOX_STATS_SQL,
}
