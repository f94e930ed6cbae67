"""Text search over the hybrid index, singly or for a whole table of queries.

A query is encoded with the catalogue's vocabulary into (term, weight) rows.
Its terms are joined to the postings, the products are summed per listing,
divided by the listing's hybrid norm and ranked.  Filters are applied to the
catalogue first and enter as a semi-join before the top-k, so a filtered
search never loses matches to an early cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import ALL_SENTINEL, MEASURES, TEXT_WEIGHT
from marketlens.functions.text import normalize_text
from marketlens.operators.features import fit_vocabulary, term_counts_of, unit_weights
from marketlens.operators.filters import ListingFilters, array_filter_predicate, bound_predicate
from marketlens.operators.index import HybridIndex, block_maxima
from marketlens.operators.listings import browse
from marketlens.session import output_path, write_and_reload

# Scores are ranked after rounding to this many decimals, so values equal up
# to floating-point noise tie and fall back to the id order.
RANK_DIGITS = 12


def rank_key(score: str):
    return F.round(F.col(score), RANK_DIGITS)


def vectorize_queries(index: HybridIndex, queries: DataFrame, key: str = "query_id",
                      text: str = "text") -> DataFrame:
    """(key, term, weight): unit sublinear TF-IDF of each query over the vocabulary.

    Null, empty or unmatched queries have no rows.
    """
    counts = term_counts_of(queries, F.col(text), key)
    return unit_weights(counts, index.vocabulary, key)


def _single_query(index: HybridIndex, query: str) -> DataFrame:
    q = index.spark.createDataFrame([(0, query)], "query_id long, text string")
    return vectorize_queries(index, q).select("term", "weight")


def postings_of(index: HybridIndex, vector: DataFrame) -> DataFrame:
    """The postings of one vector's terms, with its weights as ``q_weight``.

    A vector has at most as many terms as the vocabulary. They are named in the
    filter, so the scan skips every part of the postings without one of them.
    """
    terms = [(r["term"], r["weight"]) for r in vector.select("term", "weight").collect()]
    weights = index.spark.createDataFrame(terms, "term string, q_weight double")
    return index.postings.where(F.col("term").isin([t for t, _ in terms])).join(F.broadcast(weights), "term")


def hybrid_search(index: HybridIndex, query: str, top_k: int = 10, candidates: DataFrame | None = None,
                  text_weight: float | None = None) -> DataFrame:
    """Top ``top_k`` listings by ``w_text * (T_q . T_i) / norm_i``; scores <= 0 dropped.

    Only the postings of the query's terms are read.  ``candidates`` (listing ids that
    passed the filters) enter as a semi-join before ranking.
    """
    tw = index.settings.get("text_weight", TEXT_WEIGHT) if text_weight is None else text_weight
    qv = _single_query(index, query)
    dots = (
        postings_of(index, qv)
        .groupBy("listing_id")
        .agg(F.sum(F.col("weight") * F.col("q_weight")).alias("dot"))
    )
    scored = dots.join(index.items.select("listing_id", "norm"), "listing_id").select(
        "listing_id",
        F.when(F.col("norm") > 0, F.lit(tw) * F.col("dot") / F.col("norm")).otherwise(F.lit(0.0)).alias("search_score"),
    ).where(F.col("search_score") > 0)
    if candidates is not None:
        scored = scored.join(candidates.select("listing_id"), "listing_id", "left_semi")
    top = scored.orderBy(F.desc(rank_key("search_score")), "listing_id").limit(top_k)
    w = Window.orderBy(F.desc(rank_key("search_score")), "listing_id")
    return top.select("listing_id", "search_score", F.row_number().over(w).cast("int").alias("rank"))


def search_listings(index: HybridIndex, catalogue: DataFrame, query: str | None,
                    filters: ListingFilters = ListingFilters(), top_k: int = 50) -> DataFrame:
    """Filtered search; an empty query browses the first ``top_k`` passing listings."""
    if query is None or not query.strip():
        b = browse(catalogue, filters, top_k)
        return b.select("listing_id", F.lit(None).cast("double").alias("search_score"),
                        F.col("position").cast("int").alias("rank"))
    filtered = filters.apply(catalogue)
    return hybrid_search(index, query, top_k, candidates=filtered)


def batch_search(index: HybridIndex, catalogue: DataFrame, queries: DataFrame, top_k: int = 10,
                 tiles: DataFrame | None = None) -> DataFrame:
    """Every query of a search log with its own filters; top ``top_k`` per query.

    Uses the tiled plan (``batch_search_tiled``), which never materializes
    (query, listing, term) rows; ``batch_search_join`` is the same result as
    a join plan.  Who searches again and again stores the ``tiles`` once (``listing_tiles``).
    """
    return batch_search_tiled(index, catalogue, queries, top_k, tiles=tiles)


def batch_search_join(index: HybridIndex, catalogue: DataFrame, queries: DataFrame, top_k: int = 10) -> DataFrame:
    """``batch_search`` as one join plan.

    Query vectors join the postings on term (a shuffle join, or a
    broadcast when AQE sees a small side; hot terms are split by AQE's skew
    join), products are summed per (query, listing) with map-side partial
    aggregation, listing attributes and the query's filters are joined on, the
    filters are evaluated per pair, and a per-query limit (partial before the
    shuffle) keeps the top ``top_k``.
    """
    tw = index.settings.get("text_weight", TEXT_WEIGHT)
    qv = vectorize_queries(index, queries).select("query_id", "term", F.col("weight").alias("q_weight"))
    dots = (
        qv.join(index.postings, "term")
        .groupBy("query_id", "listing_id")
        .agg(F.sum(F.col("weight") * F.col("q_weight")).alias("dot"))
    )
    attrs = catalogue.select(
        "listing_id", "brand", "vehicle_type_display", "location", "price", "km_driven", "age"
    ).join(index.items.select("listing_id", "norm"), "listing_id")
    qf = queries.select("query_id", "brands", "vehicle_types", "locations", "price_min", "price_max", "km_max",
                        "age_max")
    pairs = dots.join(attrs, "listing_id").join(qf, "query_id")
    passes = (
        array_filter_predicate(F.col("brands"), F.col("brand"))
        & array_filter_predicate(F.col("vehicle_types"), F.col("vehicle_type_display"))
        & array_filter_predicate(F.col("locations"), F.col("location"))
        & bound_predicate(F.col("price"), F.col("price_min"), F.col("price_max"))
        & bound_predicate(F.col("km_driven"), None, F.col("km_max"))
        & bound_predicate(F.col("age"), None, F.col("age_max"))
    )
    scored = pairs.where(passes).select(
        "query_id",
        "listing_id",
        F.when(F.col("norm") > 0, F.lit(tw) * F.col("dot") / F.col("norm")).otherwise(F.lit(0.0)).alias("search_score"),
    ).where(F.col("search_score") > 0)
    w = Window.partitionBy("query_id").orderBy(F.desc(rank_key("search_score")), "listing_id")
    return (
        scored.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= top_k)
        .select("query_id", "listing_id", "search_score", F.col("rank").cast("int"))
    )


def tfidf_search(catalogue: DataFrame, query: str, filters: ListingFilters = ListingFilters(),
                 top_k: int = 10, max_features: int = 1000) -> DataFrame:
    """Plain TF-IDF search fitted on the filtered rows only (no index needed).

    Text is brand, model, ``vehicle_type`` and ``description_norm`` (or
    ``description`` when that column is absent); raw tf, no df pruning,
    ``max_features`` terms, N = filtered rows, score = cosine ``T_q . T_i``.
    """
    rows = filters.apply(catalogue)
    desc_col = "description_norm" if "description_norm" in rows.columns else "description"

    def part(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit("")) if name in rows.columns else F.lit("")

    text = F.concat_ws(" ", part("brand"), part("model"), part("vehicle_type"), part(desc_col))
    counts = term_counts_of(rows, text, "listing_id")
    n = rows.agg(F.count(F.lit(1)).cast("double")).scalar()
    vocab = fit_vocabulary(counts, n, min_df=1, max_df=float("inf"), max_features=max_features)
    docs = unit_weights(counts, vocab, "listing_id", sublinear=False)
    q = catalogue.sparkSession.createDataFrame([(0, query)], "query_id long, text string")
    qv = unit_weights(term_counts_of(q, F.col("text"), "query_id"), vocab, "query_id", sublinear=False).select(
        "term", F.col("weight").alias("q_weight"))
    scored = (
        docs.join(F.broadcast(qv), "term")
        .groupBy("listing_id")
        .agg(F.sum(F.col("weight") * F.col("q_weight")).alias("search_score"))
        .where(F.col("search_score") > 0)
    )
    top = scored.orderBy(F.desc(rank_key("search_score")), "listing_id").limit(top_k)
    w = Window.orderBy(F.desc(rank_key("search_score")), "listing_id")
    return top.select("listing_id", "search_score", F.row_number().over(w).cast("int").alias("rank"))


def attach_listing_columns(hits: DataFrame, catalogue: DataFrame,
                           columns=("brand", "model", "price", "km_driven", "age", "location")) -> DataFrame:
    """Full listing fields for scored ids (inner join; unknown ids drop out)."""
    return hits.join(catalogue.select("listing_id", *columns), "listing_id")



# ---- many queries: tiled exact scoring ------------------------------------------

TILED_SCHEMA = "query_id long, listing_id long, search_score double"
LISTING_TILE_SCHEMA = (
    "number long, listing_id array<long>, brand array<string>, vehicle_type_display array<string>, location array<string>, "
    "price array<double>, km_driven array<double>, age array<double>, terms array<int>, places array<int>, shares array<double>")
_FILTER_LISTS = (("brands", "brand"), ("vehicle_types", "vehicle_type_display"), ("locations", "location"))
_FILTER_BOUNDS = (("price_min", "price", np.greater_equal), ("price_max", "price", np.less_equal),
                  ("km_max", "km_driven", np.less_equal), ("age_max", "age", np.less_equal))
_QUERY_COLUMNS = ("query_id", "brands", "vehicle_types", "locations", "price_min", "price_max", "km_max", "age_max", "tids", "tws")


def in_pieces(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches, ``size`` at a time."""
    waiting, rows = [], 0
    for batch in batches:
        while rows + len(batch) >= size:
            yield pa.Table.from_batches([*waiting, batch.slice(0, size - rows)])
            batch, waiting, rows = batch.slice(size - rows), [], 0
        if len(batch):
            waiting, rows = [*waiting, batch], rows + len(batch)
    if rows:
        yield pa.Table.from_batches(waiting)


def _as_one_row(columns: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """Each column as a list column with a single row."""
    return {name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for name, values in columns.items()}


def _listing_tiles(size: int, tw: float):
    """A function that makes one row of up to ``size`` listings, with their terms as postings.

    ``shares`` is what a query's weight for the term earns with the listing.
    """
    def pack(batches):
        for table in in_pieces(batches, size):
            table = table.combine_chunks()
            columns = {name: table[name].combine_chunks() for name in table.column_names}
            terms, weights = (columns.pop(name).flatten().to_numpy() for name in ("term_ids", "weights"))
            norm = columns.pop("norm").to_numpy()
            places = np.repeat(np.arange(len(table), dtype=np.int32), pc.list_value_length(table["term_ids"]).to_numpy())
            order = np.argsort(terms, kind="stable")
            shares = tw * weights / np.where(norm > 0, norm, np.inf)[places]
            columns |= {"terms": pa.array(terms[order]), "places": pa.array(places[order]), "shares": pa.array(shares[order])}
            yield pa.RecordBatch.from_pydict({"number": pa.array([columns["listing_id"][0].as_py()])} | _as_one_row(columns))

    return pack


def _query_tiles(size: int):
    """A function that makes one row of up to ``size`` queries."""
    def pack(batches):
        for table in in_pieces(batches, size):
            yield pa.RecordBatch.from_pydict(_as_one_row({name: table[name].combine_chunks() for name in table.column_names}))

    return pack


class _Filters:
    """The filters of one tile's queries, to be tested on one tile's listings."""

    def __init__(self, queries: dict[str, pa.Array], listings: dict[str, pa.Array]):
        self.lists = []
        for asked, column in _FILTER_LISTS:
            # The last code is for nulls, which pass no list.
            coded = listings[column].dictionary_encode()
            codes = coded.indices.fill_null(len(coded.dictionary)).to_numpy()
            values = queries[asked].flatten()
            row = np.repeat(np.arange(len(queries[asked])), pc.list_value_length(queries[asked]).fill_null(0).to_numpy())
            allowed = np.zeros((len(queries[asked]), len(coded.dictionary) + 1), dtype=bool)
            known = pc.index_in(values, value_set=coded.dictionary).fill_null(-1).to_numpy()
            allowed[row[known >= 0], known[known >= 0]] = True
            everything = np.bincount(row, minlength=len(allowed)) == 0
            everything[row[pc.equal(values, ALL_SENTINEL).fill_null(False).to_numpy(zero_copy_only=False)]] = True
            allowed[everything] = True
            self.lists.append((allowed, codes, everything))
        numbers = lambda values: values.cast(pa.float64()).fill_null(np.nan).to_numpy()
        self.bounds = [(numbers(queries[bound]), numbers(listings[column]), holds) for bound, column, holds in _FILTER_BOUNDS]

    def passing(self, queries: np.ndarray, listings: np.ndarray) -> np.ndarray:
        """Which of the given listings (columns) pass the filters of the given queries (rows)."""
        out = np.ones((len(queries), len(listings)), dtype=bool)
        for allowed, codes, everything in self.lists:
            if not everything[queries].all():
                out &= allowed[queries][:, codes[listings]]
        for limits, values, holds in self.bounds:
            limit = limits[queries][:, None]
            if not np.isnan(limit).all():
                out &= np.isnan(limit) | holds(values[listings], limit)
        return out


def _texts(queries: dict[str, pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Terms, weights and row numbers of neighbouring queries with the same text."""
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(queries["tids"]).to_numpy())])
    terms, weights = queries["tids"].flatten().to_numpy(), queries["tws"].flatten().to_numpy()
    text = lambda row: (terms[ends[row]:ends[row + 1]].tobytes(), weights[ends[row]:ends[row + 1]].tobytes())
    for _, rows in groupby(range(len(ends) - 1), key=text):
        rows = np.fromiter(rows, dtype=np.int64)
        yield terms[ends[rows[0]]:ends[rows[0] + 1]], weights[ends[rows[0]]:ends[rows[0] + 1]], rows


def _best_in_tile(listings: dict[str, pa.Array], queries: dict[str, pa.Array], top_k: int):
    """Row numbers of queries and listings, and scores: each query's ``top_k`` best in the tile.

    A text is scored once for all its neighbouring queries. Their filters are tested on
    the listings that score highest, and on all others only where too few of those pass.
    """
    ids = listings["listing_id"].to_numpy()
    terms, places, shares = (listings[name].to_numpy() for name in ("terms", "places", "shares"))
    filters = _Filters(queries, listings)
    # The margin keeps what equals a floor after rounding.
    floors = queries["floor"].fill_null(0.0).to_numpy() - 1e-11 if "floor" in queries else np.zeros(len(queries["query_id"]))
    for asked, weights, rows in _texts(queries):
        start, end = np.searchsorted(terms, asked), np.searchsorted(terms, asked, side="right")
        met = np.concatenate([places[a:b] for a, b in zip(start, end)])
        earned = np.concatenate([w * shares[a:b] for w, a, b in zip(weights, start, end)])
        scores = np.bincount(met, earned, len(ids))
        found = np.flatnonzero((scores > 0) & (scores >= floors[rows].min()))
        rows = rows[floors[rows] <= scores.max(initial=0.0)]
        if not len(found) or not len(rows):
            continue
        ranked = np.round(scores[found], RANK_DIGITS)
        high = np.arange(len(found))
        if len(found) > 64 * top_k:
            high = np.flatnonzero(ranked >= np.partition(ranked, -64 * top_k)[-64 * top_k])
        while len(rows):
            all_found, short = len(high) == len(found), []
            step = max(1, 1_000_000 // len(high))
            for part in np.split(rows, range(step, len(rows), step)):
                passing = filters.passing(part, found[high])
                if not all_found:
                    enough = (np.count_nonzero(passing, axis=1) >= top_k) | (floors[part] > ranked[high].min())
                    short.append(part[~enough])
                    part, passing = part[enough], passing[enough]
                row, column = np.divmod(np.flatnonzero(passing), len(high))
                column = high[column]
                order = np.lexsort((ids[found[column]], -ranked[column], row))
                row, column = row[order], found[column[order]]
                first = np.arange(len(row)) - np.searchsorted(row, row) < top_k
                yield part[row[first]], column[first], scores[column[first]]
            rows, high = np.concatenate(short) if short else rows[:0], np.arange(len(found))


def _score_tiles(top_k: int):
    """A function that scores each row's tile of listings for its tile of queries."""
    def score(batches):
        for batch in batches:
            for at in range(len(batch)):
                side = {name: batch[name][at].values for name in batch.schema.names if name != "number"}
                found = [*_best_in_tile(side, side, top_k)]
                if found:
                    query, listing, scores = (np.concatenate(column) for column in zip(*found))
                    yield pa.RecordBatch.from_pydict({
                        "query_id": side["query_id"].take(pa.array(query)), "listing_id": side["listing_id"].take(pa.array(listing)),
                        "search_score": pa.array(scores)})

    return score


def query_vectors(index: HybridIndex, queries: DataFrame) -> DataFrame:
    """(query_id, tids, tws): each query's vector as arrays in term order."""
    vocab_ids = F.broadcast(index.vocabulary.select("term", "term_id"))
    grouped = vectorize_queries(index, queries).join(vocab_ids, "term").groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("t"))
    return grouped.select("query_id", F.col("t.term_id").alias("tids"), F.col("t.weight").alias("tws"))


def block_bounds(index: HybridIndex, vectors: DataFrame) -> DataFrame:
    """(query_id, block, bound, place): the highest score each query can reach in each block.

    ``place`` numbers a query's blocks from the highest bound. A block without
    any of a query's terms has no row.
    """
    tw = index.settings.get("text_weight", TEXT_WEIGHT)
    terms = vectors.select("query_id", F.explode(F.arrays_zip("tids", "tws")).alias("t"))
    terms = terms.select("query_id", F.col("t.tids").alias("term_id"), F.col("t.tws").alias("weight"))
    bounds = terms.join(block_maxima(index.vectors), "term_id").groupBy("query_id", "block").agg(
        (F.lit(tw) * F.sum(F.col("weight") * F.col("share"))).alias("bound"))
    order = Window.partitionBy("query_id").orderBy(F.desc("bound"), "block")
    return bounds.withColumn("place", F.row_number().over(order))


def listing_tiles(index: HybridIndex, catalogue: DataFrame, size: int = 32768) -> DataFrame:
    """The catalogue with its text vectors, stored as tiles of up to ``size`` listings, one row each."""
    listed = catalogue.select(
        "listing_id", "brand", "vehicle_type_display", "location", *[F.col(m).cast("double").alias(m) for m in MEASURES]
    ).join(index.vectors.select("listing_id", "norm", "term_ids", "weights"), "listing_id")
    pack = _listing_tiles(size, index.settings.get("text_weight", TEXT_WEIGHT))
    return write_and_reload(listed.mapInArrow(pack, LISTING_TILE_SCHEMA), f"{output_path(index.spark, 'search')}/listings")


def batch_search_tiled(index: HybridIndex, catalogue: DataFrame, queries: DataFrame, top_k: int = 10,
                       query_tile: int = 8192, first_tiles: int = 1, listing_tile: int = 32768,
                       tiles: DataFrame | None = None) -> DataFrame:
    """``batch_search`` without materializing (query, listing, term) rows.

    Listings and queries are written as tiles, one row each. A Cartesian product
    brings every tile of queries to every tile of listings where the tables lie,
    so nothing is copied through a shuffle, and NumPy scores each pair of tiles.
    The queries first meet about the square root of all tiles of listings, but at
    least ``first_tiles``. Their
    ``top_k``-th best score there is a floor for the other tiles, which therefore
    return few rows. Exact: only listings below the floor are left out.
    """
    spark = index.spark
    path, cores = output_path(spark, "search"), spark.sparkContext.defaultParallelism
    if tiles is None:
        tiles = listing_tiles(index, catalogue, listing_tile)
    numbers = sorted(r.number for r in tiles.select("number").collect())
    chosen = numbers[::max(1, min(math.isqrt(len(numbers)), len(numbers) // first_tiles))]
    first = F.col("number").isin(chosen)
    asked = queries.select(*_QUERY_COLUMNS[:-2]).join(query_vectors(index, queries), "query_id").select(*_QUERY_COLUMNS)
    order = Window.partitionBy("query_id").orderBy(F.desc(rank_key("search_score")), "listing_id")

    def search(some: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        # Equal texts come to lie side by side, and a frequent one is still divided.
        schema = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in rows.schema)
        packed = rows.repartitionByRange(cores, "tids", "tws", "query_id").sortWithinPartitions("tids", "tws").mapInArrow(
            _query_tiles(query_tile), schema)
        packed = write_and_reload(packed, f"{path}/{name}").hint("shuffle_replicate_nl")
        met = some.crossJoin(packed).mapInArrow(_score_tiles(top_k), TILED_SCHEMA)
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_k)

    best = write_and_reload(search(tiles.where(first), asked, "queries"), f"{path}/first")
    if len(chosen) < len(numbers):
        floors = best.where(F.col("rank") == top_k).select("query_id", F.col("search_score").alias("floor"))
        rest = search(tiles.where(~first), asked.join(floors, "query_id", "left"), "floors")
        best = best.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_k)
    return best.select("query_id", "listing_id", "search_score", F.col("rank").cast("int"))


def fruitless_searches(index: HybridIndex, catalogue: DataFrame, queries: DataFrame) -> DataFrame:
    """Search texts that found nothing at least once, with how often they were asked.

    A search finds a listing that passes its filters and shares a term with its
    text; a blank text only has filters.  Texts are compared in normal form.
    Blank searches go through the same search with one term that every listing
    has, once per different set of filters.
    """
    filters = ["brands", "vehicle_types", "locations", "price_min", "price_max", "km_max", "age_max"]
    asked = queries.select("query_id", *filters, F.coalesce(normalize_text(F.col("text")), F.lit("")).alias("text"))
    found = batch_search(index, catalogue, asked.where("text != ''"), 1).select("query_id")
    sets = asked.where("text = ''").groupBy(*filters).agg(F.min("query_id").alias("query_id"))
    common, spark = "every", index.spark
    vocabulary = spark.createDataFrame([(common, 1.0, 0)], "term string, idf double, term_id int")
    vectors = catalogue.select("listing_id", F.lit(1.0).alias("norm"), F.array(F.lit(0)).alias("term_ids"),
                               F.array(F.lit(1.0)).alias("weights"))
    everything = replace(index, vocabulary=vocabulary, vectors=vectors)
    passed = batch_search(everything, catalogue, sets.withColumn("text", F.lit(common)), 1).select(F.col("query_id").alias("set_id"))
    same = F.lit(True)
    for name in filters:
        same = same & F.col(f"b.{name}").eqNullSafe(F.col(f"s.{name}"))
    passing_sets = sets.withColumnRenamed("query_id", "set_id").join(passed, "set_id")
    blank = asked.where("text = ''").alias("b").join(passing_sets.alias("s"), same, "left_semi").select("query_id")
    answered = found.union(blank).withColumn("found", F.lit(1))
    return asked.join(answered, "query_id", "left").groupBy("text").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("found").isNull()).alias("zero_searches"),
    ).where("zero_searches > 0")
