"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
produce stored tables (catalogue, index, recommendations, exports) write
them below the shared folder named by ``spark.checkpoint.dir`` and return the
table read back.  Parameters a user would choose on a page (queries,
filters, seeds) have defaults here and are keyword arguments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import MEASURES, UNLABELLED_SEGMENT
from marketlens.functions import display
from marketlens.operators import filters as flt
from marketlens.operators import listings as lst
from marketlens.operators import reports as rep
from marketlens.operators import stats as sts
from marketlens.operators.features import (
    detect_flag_columns,
    flag_vector,
    robust_scale,
    search_document as document_column,
    standard_scale,
    term_counts as listing_term_counts,
)
from marketlens.operators.index import HybridIndex, build_index, update_index
from marketlens.operators.labels import attach_segment_labels, keep_top_categories, resolve_columns
from marketlens.operators.search import (
    attach_listing_columns,
    batch_search,
    fruitless_searches,
    hybrid_search,
    search_listings,
    tfidf_search,
    vectorize_queries,
)
from marketlens.operators import alerts, cleaning, history, merge, pricing
from marketlens.operators import recommend as rec
from marketlens.operators import segments as seg
from marketlens.session import output_path, write_and_reload
from marketlens.sources import exports
from marketlens.sources.catalogue import load_listings, number_rows, read_catalogue_csv, read_table, validate_catalogue
from marketlens.streaming import feeds

DEMO_QUERY = "kaito lumen chính chủ"
DEMO_FILTERS = flt.ListingFilters(vehicle_types=("Tay ga",), price=(10.0, 60.0))


def listings(spark: SparkSession, data_dir: str, filters: flt.ListingFilters | None = None) -> DataFrame:
    """The validated catalogue (NaN measures as null).

    The ranges of ``filters`` are tested on the stored columns, before NaN becomes
    null, so that they reach the Parquet scan.  The caller applies the rest.
    """
    path = f"{data_dir.rstrip('/')}/listings.parquet"
    whole = load_listings(spark, path)
    if filters is None:
        return whole
    return validate_catalogue(flt.apply_predicates(spark.read.parquet(path), filters.ranges()))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_labels")


_INDEXES: dict[tuple[str, str], HybridIndex] = {}


def catalogue_index(spark: SparkSession, data_dir: str) -> HybridIndex:
    """The hybrid index of a data folder, built once per application and stored."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    if key not in _INDEXES:
        _INDEXES[key] = build_index(listings(spark, data_dir), output_path(spark, "index"))
    return _INDEXES[key]


def first_listing_id(spark: SparkSession, data_dir: str) -> int:
    """The smallest listing id: the default seed of single-listing pages."""
    return listings(spark, data_dir).agg(F.min("listing_id")).first()[0]


# ---- display --------------------------------------------------------------

def format_price(spark, data_dir):
    return listings(spark, data_dir).select("listing_id", display.format_price(F.col("price")).alias("price_text"))


def format_km(spark, data_dir):
    return listings(spark, data_dir).select("listing_id", display.format_km(F.col("km_driven")).alias("km_text"))


def description_preview(spark, data_dir, width: int = 80):
    df = listings(spark, data_dir)
    src = "description_norm" if "description_norm" in df.columns else "description"
    return df.select("listing_id", display.description_preview(F.col(src), width).alias("preview"))


def best_description(spark, data_dir):
    df = listings(spark, data_dir)
    norm = F.col("description_norm") if "description_norm" in df.columns else None
    return df.select("listing_id", display.best_description(norm, F.col("description")).alias("best_text"))


def display_fields(spark, data_dir):
    df = attach_segment_labels(listings(spark, data_dir), labels(spark, data_dir))
    return df.select(
        "listing_id",
        display.title(F.col("brand"), F.col("model")).alias("title"),
        display.age_text(F.col("age")).alias("age_text"),
        F.substring("cluster_name", 1, 20).alias("short_label"),
    )


# ---- filters --------------------------------------------------------------

def filter_values(spark, data_dir, column: str = "brand", values=("Kaito", "Yoshida")):
    return flt.filter_values(listings(spark, data_dir), column, list(values)).select("listing_id")


def filter_engine_capacity(spark, data_dir, values=("110", "125")):
    return flt.filter_engine_capacity(listings(spark, data_dir), list(values)).select("listing_id")


def filter_range(spark, data_dir, column: str = "price", lo: float | None = 10.0, hi: float | None = 50.0):
    measure = {"km_driven": "km"}.get(column, column)
    ranges = flt.ListingFilters(**{measure: (lo, hi)}) if column in MEASURES else None
    return flt.filter_range(listings(spark, data_dir, ranges), column, lo, hi).select("listing_id")


def filter_listings(spark, data_dir, filters: flt.ListingFilters = DEMO_FILTERS):
    return flt.filter_listings(listings(spark, data_dir, filters), filters).select("listing_id")


def filter_by_segment_label(spark, data_dir, brands=("Kaito", "Yoshida"),
                            segment_names=("Xe phổ thông", "Gần như mới")):
    return flt.filter_by_segment_label(
        listings(spark, data_dir), labels(spark, data_dir), list(brands), list(segment_names)
    ).select("listing_id")


def keep_top_brands(spark, data_dir, n: int = 10):
    return keep_top_categories(listings(spark, data_dir), "brand", n).select("listing_id", "brand")


def resolve_columns_job(spark, data_dir):
    roles = resolve_columns(listings(spark, data_dir))
    return spark.createDataFrame(sorted(roles.items()), "role string, column_name string")


def attach_segment_labels_job(spark, data_dir, default: str | None = None):
    df = listings(spark, data_dir).select("listing_id", "cluster")
    return attach_segment_labels(df, labels(spark, data_dir), default).select("listing_id", "cluster", "cluster_name")


# ---- listing views ----------------------------------------------------------

def newest_listings(spark, data_dir, n: int = 9):
    return lst.newest_listings(listings(spark, data_dir), n)


def browse_listings(spark, data_dir, filters: flt.ListingFilters = DEMO_FILTERS, n: int = 50):
    return lst.browse(listings(spark, data_dir, filters), filters, n)


def paginate_results(spark, data_dir, page: int = 0, size: int = 9):
    df = listings(spark, data_dir).select("listing_id", "price")
    return lst.paginate(df, [F.desc_nulls_last("price"), F.asc("listing_id")], page, size)


def segment_examples(spark, data_dir, n: int = 3):
    return lst.segment_examples(listings(spark, data_dir), n)


def segment_sample(spark, data_dir, cap: int = 300, seed: int = 42):
    return lst.segment_sample(listings(spark, data_dir), cap, seed)


def listing_detail(spark, data_dir, listing_id: int | None = None):
    lid = first_listing_id(spark, data_dir) if listing_id is None else listing_id
    return lst.listing_detail(listings(spark, data_dir), labels(spark, data_dir), lid)


def segment_points(spark, data_dir):
    return lst.segment_points(listings(spark, data_dir), labels(spark, data_dir))


def export_projection(spark, data_dir, columns=None):
    cols = columns or ("brand", "model", "price", "km_driven", "age", "location", "cluster")
    out, _ = lst.export_projection(listings(spark, data_dir), labels(spark, data_dir), cols)
    return out


# ---- reports ----------------------------------------------------------------

def catalogue_overview(spark, data_dir):
    return rep.catalogue_overview(listings(spark, data_dir))


def market_kpis(spark, data_dir):
    return rep.market_kpis(listings(spark, data_dir))


def segment_profile(spark, data_dir):
    return rep.segment_profile(listings(spark, data_dir), labels(spark, data_dir))


def segment_price_stats(spark, data_dir):
    return rep.segment_price_stats(listings(spark, data_dir), labels(spark, data_dir))


def segment_distribution(spark, data_dir):
    return rep.segment_distribution(listings(spark, data_dir), labels(spark, data_dir))


def top_brands(spark, data_dir, n: int = 10):
    return rep.top_brands(listings(spark, data_dir), n)


def top_locations(spark, data_dir, n: int = 15):
    return rep.top_locations(listings(spark, data_dir), n)


def top_brands_by_price(spark, data_dir, n: int = 15):
    return rep.top_by_mean_price(listings(spark, data_dir), "brand", n)


def brand_share_top10(spark, data_dir):
    return rep.brand_share_top(listings(spark, data_dir), 10)


def brand_stats(spark, data_dir, n: int = 10):
    return rep.brand_stats(listings(spark, data_dir), n)


def location_stats(spark, data_dir, n: int = 20, digits: int = 1):
    return rep.location_stats(listings(spark, data_dir), n, digits)


def brand_leaderboard(spark, data_dir, n: int = 10):
    return rep.brand_leaderboard(listings(spark, data_dir), n)


def location_leaderboard(spark, data_dir, n: int = 15):
    return rep.location_leaderboard(listings(spark, data_dir), n)


def brand_insights(spark, data_dir):
    return rep.brand_insights(listings(spark, data_dir))


def location_insights(spark, data_dir, n: int = 15):
    return rep.location_insights(listings(spark, data_dir), n)


def brand_segment_crosstab(spark, data_dir, n: int = 10):
    return rep.category_segment_crosstab(listings(spark, data_dir), "brand", n)


def location_segment_crosstab(spark, data_dir, n: int = 15):
    return rep.category_segment_crosstab(listings(spark, data_dir), "location", n)


def facet_values(spark, data_dir):
    return rep.facet_values(listings(spark, data_dir))


def dependent_models(spark, data_dir, brands=("Kaito", "Yoshida")):
    return rep.dependent_values(listings(spark, data_dir), "brand", list(brands), "model")


def range_bounds(spark, data_dir):
    return rep.range_bounds(listings(spark, data_dir))


# ---- statistics ---------------------------------------------------------------

def price_histogram(spark, data_dir, bins: int = 30):
    return sts.histogram(listings(spark, data_dir), "price", bins)


def age_histogram(spark, data_dir, bins: int = 20):
    return sts.histogram(listings(spark, data_dir), "age", bins)


def price_bands(spark, data_dir):
    return sts.price_bands(listings(spark, data_dir))


def km_bands(spark, data_dir):
    return sts.km_bands(listings(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return sts.correlation_matrix(listings(spark, data_dir))


def box_stats(spark, data_dir):
    return sts.box_stats(listings(spark, data_dir))


def box_outliers(spark, data_dir):
    return sts.box_outliers(listings(spark, data_dir))


def approx_segment_quartiles(spark, data_dir):
    return sts.approx_quartiles(listings(spark, data_dir))


def polynomial_trend(spark, data_dir):
    return sts.polynomial_trend(listings(spark, data_dir))


def trend_curve(spark, data_dir):
    return sts.trend_curve(listings(spark, data_dir))


def describe_numeric(spark, data_dir):
    return sts.describe_numeric(listings(spark, data_dir))


def missing_values(spark, data_dir):
    return sts.missing_values(read_table(spark, data_dir, "listings"))


def table_shape(spark, data_dir):
    return sts.table_shape(read_table(spark, data_dir, "listings"))


# ---- features and search ------------------------------------------------------

def search_document(spark, data_dir, boost: int = 5):
    df = listings(spark, data_dir)
    return df.select("listing_id", document_column(df, boost).alias("document"))


def term_counts(spark, data_dir):
    return listing_term_counts(listings(spark, data_dir))


def build_search_index(spark, data_dir):
    return catalogue_index(spark, data_dir).vocabulary.select("term", "doc_freq", "corpus_freq", "idf")


def refresh_search_index(spark, data_dir):
    """The stored index after the crawl feed, with only the changed listings read again."""
    updates = read_table(spark, data_dir, "listing_updates")
    index = update_index(catalogue_index(spark, data_dir), refresh_catalogue(spark, data_dir),
                         updates.select("listing_id"), output_path(spark, "index"))
    return index.vocabulary.select("term", "doc_freq", "corpus_freq", "idf")


def tfidf_postings(spark, data_dir):
    return catalogue_index(spark, data_dir).postings


def robust_scale_job(spark, data_dir):
    df = listings(spark, data_dir)
    z = robust_scale(df)
    return df.select("listing_id", z[0].alias("price_z"), z[1].alias("km_z"), z[2].alias("age_z"))


def standard_scale_job(spark, data_dir):
    df = listings(spark, data_dir)
    z = standard_scale(df)
    return df.select("listing_id", z[0].alias("price_z"), z[1].alias("km_z"), z[2].alias("age_z"))


def detect_flag_columns_job(spark, data_dir):
    flags = detect_flag_columns(listings(spark, data_dir))
    rows = [(c, float(w), i) for i, (c, w) in enumerate(flags)]
    return spark.createDataFrame(rows, "column_name string, weight double, position int")


def flag_features(spark, data_dir):
    df = listings(spark, data_dir)
    return df.select("listing_id", flag_vector(detect_flag_columns(df)).alias("flags"))


def hybrid_vectors(spark, data_dir):
    return catalogue_index(spark, data_dir).items.select("listing_id", "vehicle_type", "dense", "text_norm", "norm")


def vectorize_queries_job(spark, data_dir):
    log = read_table(spark, data_dir, "search_log")
    return vectorize_queries(catalogue_index(spark, data_dir), log)


def hybrid_search_job(spark, data_dir, query: str = DEMO_QUERY, top_k: int = 10):
    return hybrid_search(catalogue_index(spark, data_dir), query, top_k)


def search_catalogue(spark, data_dir, query: str = DEMO_QUERY, filters: flt.ListingFilters = DEMO_FILTERS,
                     top_k: int = 50):
    return search_listings(catalogue_index(spark, data_dir), listings(spark, data_dir, filters), query, filters, top_k)


def batch_search_log(spark, data_dir, top_k: int = 10):
    log = read_table(spark, data_dir, "search_log")
    return batch_search(catalogue_index(spark, data_dir), listings(spark, data_dir), log, top_k)


def search_result_summary(spark, data_dir):
    hits = batch_search_log(spark, data_dir)
    priced = hits.join(listings(spark, data_dir).select("listing_id", "price"), "listing_id")
    return rep.price_summary(priced)


def tfidf_search_job(spark, data_dir, query: str = "xe tay ga chính chủ",
                     filters: flt.ListingFilters = flt.ListingFilters(), top_k: int = 10):
    return tfidf_search(listings(spark, data_dir), query, filters, top_k)


def attach_listing_columns_job(spark, data_dir):
    views = read_table(spark, data_dir, "detail_views").select("view_id", "listing_id")
    return attach_listing_columns(views, listings(spark, data_dir)).select(
        "view_id", "listing_id", "brand", "model", "price", "km_driven", "age", "location")


# ---- recommendations ----------------------------------------------------------

def similar_listings(spark, data_dir, listing_id: int | None = None, top_k: int = 5):
    seed = first_listing_id(spark, data_dir) if listing_id is None else listing_id
    recs = rec.recommend(catalogue_index(spark, data_dir), seed, top_k, same_type=True)
    return attach_listing_columns(recs, listings(spark, data_dir), ("brand", "model", "price")).select(
        "listing_id", "similarity_score", "rank", "brand", "model", "price").orderBy("rank")


def recommend_any_type(spark, data_dir, listing_id: int | None = None, top_k: int = 5):
    seed = first_listing_id(spark, data_dir) if listing_id is None else listing_id
    return rec.recommend(catalogue_index(spark, data_dir), seed, top_k, same_type=False)


def recommend_numeric(spark, data_dir, listing_id: int | None = None, top_k: int = 5):
    df = listings(spark, data_dir)
    if listing_id is None:
        complete = df.where(F.col("price").isNotNull() & F.col("km_driven").isNotNull() & F.col("age").isNotNull())
        listing_id = complete.agg(F.min("listing_id")).first()[0]
    return rec.recommend_numeric(df, listing_id, top_k)


def recommend_all(spark, data_dir, top_k: int = 5):
    """Five most similar same-type listings for every listing, stored as a table."""
    recs = rec.recommend_batch(catalogue_index(spark, data_dir), None, top_k)
    return write_and_reload(recs, output_path(spark, "recommendations", "all"))


def approx_recommend_all(spark, data_dir, top_k: int = 5):
    """Nearly the same as ``recommend_all``, for catalogues too large to compare all pairs."""
    path = output_path(spark, "recommendations", "approximate")
    recs = rec.recommend_approx(catalogue_index(spark, data_dir), f"{path}/work", top_k)
    return write_and_reload(recs, f"{path}/result")


def recommend_viewed(spark, data_dir, top_k: int = 5):
    """Recommendations for every listing buyers opened, stored as a table."""
    views = read_table(spark, data_dir, "detail_views").select("listing_id")
    recs = rec.recommend_batch(catalogue_index(spark, data_dir), views, top_k)
    return write_and_reload(recs, output_path(spark, "recommendations", "viewed"))


# ---- segments -----------------------------------------------------------------

def stored_segment_model(spark, data_dir) -> seg.SegmentModel:
    return seg.SegmentModel.from_tables(read_table(spark, data_dir, "segment_centroids"),
                                        read_table(spark, data_dir, "segment_scaler"))


def fit_segments(spark, data_dir, k: int = 5, seed: int = 42):
    model, table = seg.fit_segments(listings(spark, data_dir), k, seed)
    seg.save_segment_model(model, None, table, output_path(spark, "segments", "fitted"))
    return table


def assign_segments(spark, data_dir):
    assigned = seg.assign_segments(listings(spark, data_dir), stored_segment_model(spark, data_dir))
    return write_and_reload(assigned, output_path(spark, "segments", "assigned"))


def save_segment_model(spark, data_dir):
    df = listings(spark, data_dir)
    model = stored_segment_model(spark, data_dir)
    stats = seg.segment_statistics(seg.assign_segments(df, model), df)
    path = output_path(spark, "segments", "model")
    seg.save_segment_model(model, labels(spark, data_dir), stats, path)
    reloaded, reloaded_labels = seg.load_segment_model(spark, path)
    assigned = seg.assign_segments(df, reloaded)
    return attach_segment_labels(assigned, reloaded_labels).select("listing_id", "cluster", "distance", "cluster_name")


def segment_catalogue(spark, data_dir, k: int = 5, seed: int = 42):
    """Refit segments, name them by centroid price after the stored model, and
    write every listing's new segment."""
    df = listings(spark, data_dir)
    model, _ = seg.fit_segments(df, k, seed)
    names = seg.labels_by_price(model, read_table(spark, data_dir, "segment_centroids"), labels(spark, data_dir))
    assigned = attach_segment_labels(seg.assign_segments(df, model), names)
    return write_and_reload(assigned.select("listing_id", "cluster", "cluster_name", "distance"),
                            output_path(spark, "segments", "catalogue"))


def replace_segment_model(spark, data_dir, k: int = 5):
    """Fit and store a model with the robust scaler, and move every listing to its new segment."""
    df = listings(spark, data_dir)
    model = seg.refit_segments(df, k)
    names = seg.labels_by_price(model, read_table(spark, data_dir, "segment_centroids"), labels(spark, data_dir))
    path = output_path(spark, "segments", "model")
    seg.save_segment_model(model, names, None, path)
    reloaded, _ = seg.load_segment_model(spark, path)
    moved = seg.moved_segments(df, stored_segment_model(spark, data_dir), reloaded)
    return write_and_reload(moved, output_path(spark, "segments", "moved"))


# ---- catalogue maintenance ------------------------------------------------------

def load_catalogue(spark, data_dir):
    """Validated catalogue written as a table and read back."""
    return write_and_reload(listings(spark, data_dir), output_path(spark, "catalogue", "validated"))


def import_catalogue(spark, csv_path: str):
    """Typed catalogue table from CSV files with header."""
    return write_and_reload(read_catalogue_csv(spark, csv_path), output_path(spark, "catalogue", "imported"))


def number_listings(spark, data_dir):
    numbered = number_rows(listings(spark, data_dir), ["posted_at", "listing_id"])
    return write_and_reload(numbered, output_path(spark, "catalogue", "numbered"))


def refresh_catalogue(spark, data_dir):
    updates = read_table(spark, data_dir, "listing_updates")
    merged = merge.refresh_catalogue(listings(spark, data_dir), updates)
    return write_and_reload(merged, output_path(spark, "catalogue", "refreshed"))


def stream_catalogue_updates(spark, data_dir, source: str | None = None, max_files_per_trigger: int | None = None):
    """Stream the feed into the catalogue; returns the final catalogue."""
    src = source or f"{data_dir.rstrip('/')}/listing_updates.parquet"
    schema = read_table(spark, data_dir, "listing_updates").schema
    root = output_path(spark, "streams", "catalogue")
    feeds.run_catalogue_stream(spark, listings(spark, data_dir), src, schema, f"{root}/table",
                               f"{root}/checkpoint", max_files_per_trigger)
    return feeds.current_catalogue(spark, f"{root}/table")


def stream_search_log(spark, data_dir, source: str | None = None, max_files_per_trigger: int | None = None):
    """Answer the search log as a stream against the stored index."""
    src = source or f"{data_dir.rstrip('/')}/search_log.parquet"
    schema = read_table(spark, data_dir, "search_log").schema
    index = catalogue_index(spark, data_dir)
    root = output_path(spark, "streams", "search")
    feeds.run_search_stream(spark, index.path, listings(spark, data_dir), src, schema, f"{root}/results",
                            f"{root}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    return feeds.search_answers(spark, f"{root}/results")


def stream_segment_assignment(spark, data_dir, source: str | None = None, max_files_per_trigger: int | None = None):
    src = source or f"{data_dir.rstrip('/')}/listing_updates.parquet"
    schema = read_table(spark, data_dir, "listing_updates").schema
    root = output_path(spark, "streams", "segments")
    feeds.run_segment_stream(spark, stored_segment_model(spark, data_dir), src, schema, f"{root}/results",
                             f"{root}/checkpoint", max_files_per_trigger)
    return spark.read.parquet(f"{root}/results")


# ---- exports ------------------------------------------------------------------------

EXPORT_BRANDS = ("Kaito", "Yoshida", "Suzari")
EXPORT_SEGMENTS = ("Tất cả",)


def export_selection(spark, data_dir, brands=EXPORT_BRANDS, segment_names=EXPORT_SEGMENTS, columns=None):
    df = flt.filter_by_segment_label(listings(spark, data_dir), labels(spark, data_dir), list(brands),
                                     list(segment_names))
    cols = columns or ("brand", "model", "price", "km_driven", "age", "location", "cluster")
    return lst.export_projection(df, labels(spark, data_dir), cols)


def export_catalogue_csv(spark, data_dir, **kw):
    out, headers = export_selection(spark, data_dir, **kw)
    path = output_path(spark, "exports", "csv")
    exports.export_csv(out, path, headers)
    return exports.read_export_csv(spark, path, out.schema, headers)


def export_catalogue_json(spark, data_dir, array: bool = False, **kw):
    out, headers = export_selection(spark, data_dir, **kw)
    path = output_path(spark, "exports", "json")
    exports.export_json(out, path, headers, array)
    return exports.read_export_json(spark, path, out.schema, headers, array)


def export_catalogue_xlsx(spark, data_dir, **kw):
    out, headers = export_selection(spark, data_dir, **kw)
    path = output_path(spark, "exports", "xlsx")
    exports.export_xlsx(out, path, headers)
    return exports.read_export_xlsx(spark, path, out.schema, headers)


# ---- all reports ----------------------------------------------------------------------

REPORTS = (
    "catalogue_overview", "market_kpis", "segment_profile", "segment_price_stats", "segment_distribution",
    "top_brands", "top_locations", "top_brands_by_price", "brand_share_top10", "brand_stats", "location_stats",
    "brand_leaderboard", "location_leaderboard", "brand_insights", "location_insights", "brand_segment_crosstab",
    "location_segment_crosstab", "facet_values", "range_bounds", "price_histogram", "age_histogram",
    "price_bands", "km_bands", "correlation_matrix", "box_stats", "box_outliers", "trend_curve",
    "describe_numeric", "missing_values", "table_shape",
)


def market_report(spark, data_dir, parallel_jobs: int = 4):
    """Every market and data-quality report, each written as its own table.

    The reports are independent small jobs, so up to ``parallel_jobs`` of them
    are submitted at once from driver threads and share the executors.
    Returns one row per report with the table's path and row count.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = output_path(spark, "reports")

    def write(name: str):
        path = f"{root}/{name}"
        globals()[name](spark, data_dir).write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = list(pool.map(write, REPORTS))
    return spark.createDataFrame(rows, "report string, path string, rows long")


def seller_activity(spark, data_dir):
    """Listings, reposts and mean price per seller."""
    return rep.seller_activity(listings(spark, data_dir))


# ---- over time ------------------------------------------------------------------------

def view_popularity(spark, data_dir):
    """Detail views per listing and day, with each day's ranking."""
    return history.view_popularity(read_table(spark, data_dir, "detail_views"))


def price_changes(spark, data_dir):
    """Every listing's sequence of prices in the crawl feed."""
    return history.price_changes(read_table(spark, data_dir, "listing_updates"))


def market_history(spark, data_dir):
    """Supply and prices per vehicle type at the end of every day of the crawl."""
    return history.market_history(listings(spark, data_dir), read_table(spark, data_dir, "listing_updates"))


def price_drop_alerts(spark, data_dir):
    """The first lower price after each detail view, stored as a table to notify buyers from."""
    path = output_path(spark, "alerts")
    found = alerts.price_drop_alerts(read_table(spark, data_dir, "detail_views"), read_table(spark, data_dir, "listing_updates"),
                                     listings(spark, data_dir), f"{path}/work")
    return write_and_reload(found, f"{path}/result")


def search_zero_results(spark, data_dir):
    """Search texts that found nothing, to show what buyers miss."""
    log = read_table(spark, data_dir, "search_log")
    return fruitless_searches(catalogue_index(spark, data_dir), listings(spark, data_dir), log)


def clean_catalogue(spark, data_dir):
    """The catalogue with unified names, without impossible values and reposts."""
    return cleaning.clean_catalogue(listings(spark, data_dir), output_path(spark, "catalogue", "clean"))


def recommendation_cards(spark, data_dir, top_k: int = 5):
    """Recommendations for every listing with the texts their cards show, stored as a table."""
    named = attach_segment_labels(listings(spark, data_dir), labels(spark, data_dir), UNLABELLED_SEGMENT)
    texts = named.select(
        "listing_id",
        display.title(F.col("brand"), F.col("model")).alias("title"),
        "cluster_name",
        display.format_price(F.col("price")).alias("price_text"),
        display.format_km(F.col("km_driven")).alias("km_text"),
        display.age_text(F.col("age")).alias("age_text"),
    )
    cards = recommend_all(spark, data_dir, top_k).join(texts, "listing_id").select(
        "seed_id", "listing_id", "rank", "similarity_score", display.match_text(F.col("similarity_score")).alias("match_text"),
        "title", "cluster_name", "price_text", "km_text", "age_text")
    return write_and_reload(cards, output_path(spark, "recommendations", "cards"))


def fair_prices(spark, data_dir):
    """What each listing should cost, estimated from the other listings."""
    return pricing.fair_prices(listings(spark, data_dir), output_path(spark, "prices"))


def compare_segment_models(spark, data_dir):
    """Segment models of both scalers and several sizes, to choose the one to store."""
    return seg.compare_segment_models(listings(spark, data_dir))
