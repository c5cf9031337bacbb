"""Group near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each set by its tokens, the (coordinate, value) pairs of its signature.
3. Apply prefix filtering: two sets that match in enough coordinates must share one of their rarest
   tokens, so only that prefix stays indexed. Most sets have too many unique tokens and are pruned.
4. Group posting lists with the same minimum set id into a route, so a text is shuffled once per
   route rather than once per list. Pack or split routes into tiles of bounded size, within which
   ``MinHash.link`` counts collisions and verifies edges against the full sets.
5. Compute connected components from the edges.

No step emits all pairs of a posting list, and no posting list is truncated.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from paytally.llm.dedup.components import roots
from paytally.llm.dedup.minhash import MinHash
from paytally.llm.support.tables import SaveFn, document_key, scratch, temp_column_name
from paytally.llm.support.tasks import (
    ColumnBatch,
    iter_list_views,
    map_groups,
    text_udf,
    column_type_ddl,
    utf8_bytes,
)
from paytally.operators.joins import join_lookup
from paytally.storage.shared import checkpoint_reliably

# Target number of shingles and signature tokens that a task compares at once.
TILE_SIZE = 500_000

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    that is the row's own id. Null ids sort last. Null, empty or blank texts never match. Rows with
    the same id are treated as separate documents. Texts are compared in full regardless of length,
    empty input returns no rows, and other columns are ignored. ``tile_size`` affects only the
    execution plan, never the result.
    """
    doc_id = col("document.doc_id")
    root_id = col("root.doc_id")
    return _assign_components(documents, minhash, tile_size).select(
        doc_id,
        "n_shingles",
        root_id.alias("component_id"),
        equal_null(doc_id, root_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """
    key_col = temp_column_name()
    duplicates = _assign_components(documents, minhash, tile_size).filter(
        col("document") != col("root")
    )
    keyed_docs = documents.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return keyed_docs.join(
        duplicates.select(col("document").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def _assign_components(
    documents: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and the ``root`` key of its component."""
    spark = documents.sparkSession
    texts = documents.select(
        document_key().alias("document"), utf8_bytes().alias("text")
    )
    sketch_udf = text_udf(spark, minhash.sketch, _SKETCH_SCHEMA)
    with_sketches = texts.select("document", sketch_udf("text").alias("sketch"))
    with scratch(spark) as save:
        # Signature tables are by far the largest, so delete each as soon as it is no longer needed.
        with scratch(spark) as save_signatures:
            with scratch(spark) as save_sketches:
                sketches = save_sketches(with_sketches.select("document", "sketch.*"))
                doc_digests = save(sketches.drop("signature"))
                signatures = save_signatures(_deduplicate_sets(sketches))
            sets = save(signatures.select("set", "digest", "document"))
            candidates = save(
                _shared_posting_lists(signatures, minhash, save_signatures)
            )

        components = _SimilarityJoin(minhash, tile_size, save).roots(
            candidates, sets, texts
        )
        with_roots = sets.join(components.toDF("document", "root"), "document", "left")
        roots_by_digest = save(
            with_roots.select("digest", coalesce("root", "document").alias("root"))
        )
        nonempty_docs = join_lookup(
            doc_digests.filter(col("n_shingles") > 0), roots_by_digest, ["digest"]
        )
        empty_docs = doc_digests.filter(col("n_shingles") == 0).withColumn(
            "root", col("document")
        )
        return checkpoint_reliably(nonempty_docs.unionByName(empty_docs).drop("digest"))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest", "n_shingles")
    distinct_sets = by_digest.agg(
        F.min("document").alias("document"), first("signature").alias("signature")
    )
    # A surrogate key keeps postings narrow. It is saved before use, so retries cannot change it.
    return distinct_sets.withColumn("set", monotonically_increasing_id())


def _shared_posting_lists(sets: DataFrame, minhash: MinHash, save: SaveFn) -> DataFrame:
    """Return each ``set`` with enough shared tokens to match, and those tokens' posting ``lists``.

    Each posting list is a struct of its length ``n``, ``token`` and ``route``, sorted shortest first.
    """
    size = (col("n_shingles") + minhash.coordinates).alias("size")
    postings = sets.select("set", size, explode("signature").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("n"), F.min("set").alias("route")
    )
    shared_postings = join_lookup(
        postings, save(token_stats.filter(col("n") > 1)), ["token"]
    )
    sorted_lists = sort_array(collect_list(struct("n", "token", "route")))
    lists_by_set = shared_postings.groupBy("set", "size").agg(
        sorted_lists.alias("lists")
    )
    return lists_by_set.filter(F.size("lists") >= minhash.match_threshold)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


class _SimilarityJoin:
    """Inverted-index similarity join over distinct shingle sets."""

    def __init__(self, minhash: MinHash, tile_size: int, save: SaveFn):
        self._minhash = minhash
        self._tile_size = tile_size
        self._save = save

    def roots(
        self, candidates: DataFrame, sets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the connected components of the verified edges between the sets' document keys."""
        save = self._save
        prefixes = self._prefixes(candidates)
        route_stats = prefixes.groupBy("route").agg(
            count("*").alias("n"), F.sum("size").alias("total")
        )
        routes = save(
            route_stats.filter(col("n") > 1).withColumn("blocks", self._blocks("total"))
        )
        total_size, max_blocks = routes.select(F.sum("total"), F.max("blocks")).first()
        if not total_size:
            return sets.select("document", "document").limit(0)

        members = save(
            join_lookup(prefixes, routes.select("route", "blocks"), ["route"])
        )
        routed_sets = candidates.join(members, "set", "left_semi").join(sets, "set")
        routed_sets = routed_sets.select(
            "set", "document", col("lists.token").alias("shared")
        )
        payloads = save(
            routed_sets.join(texts.dropDuplicates(["document"]), "document")
        )

        tiles = self._within_blocks(members, total_size // self._tile_size + 1)
        components = roots(self._links(tiles, payloads), save)
        if max_blocks > 1:
            tiles = self._across_blocks(
                members.filter(col("blocks") > 1), payloads, components
            )
            cross_block_edges = self._links(tiles, payloads)
            if not cross_block_edges.isEmpty():
                components = roots(components.union(cross_block_edges), save)
        return components

    def _blocks(self, size: Column | str) -> Column:
        return ceil(try_divide(size, lit(self._tile_size)))

    def _prefixes(self, candidates: DataFrame) -> DataFrame:
        """Return one row per ``set`` and ``route``, with its ``size`` and prefix ``tokens``."""
        prefix = F.slice(
            "lists", 1, F.size("lists") - self._minhash.match_threshold + 1
        )
        with_routes = candidates.withColumn(
            "route", explode(array_distinct(prefix["route"]))
        )
        route_lists = F.filter(prefix, lambda entry: entry["route"] == col("route"))
        return with_routes.select(
            "set", "size", "route", route_lists["token"].alias("tokens")
        )

    def _within_blocks(self, members: DataFrame, num_shared_tiles: int) -> DataFrame:
        """Assign each small route to a shared tile and each block of a large route to its own tile.

        Large routes are hash-partitioned twice with different salts. This connects a cluster of
        near duplicates across all blocks at linear cost.
        """
        is_large = col("blocks") > 1
        with_salt_counts = members.withColumn("deals", when(is_large, 2).otherwise(1))
        block = pmod(xxhash64("route", "deal", "set"), "blocks")
        tile = when(is_large, xxhash64("route", "deal", block))
        return with_salt_counts.withColumn("deal", _explode_range("deals")).select(
            tile.otherwise(pmod(xxhash64("route"), num_shared_tiles)).alias("tile"),
            "set",
            "tokens",
            col("set").alias("group"),
            lit(True).alias("probes"),
        )

    def _across_blocks(
        self, members: DataFrame, payloads: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build tiles in which sets outside a route's largest component probe all of its blocks.

        Any missing edge joins two components, so at least one endpoint is outside the largest.
        """
        with_roots = payloads.join(
            components.toDF("document", "root"), "document", "left"
        )
        labels = with_roots.select(
            "set", xxhash64(coalesce("root", "document")).alias("group")
        )
        members = self._save(members.join(labels, "set"))
        component_sizes = members.groupBy("route", "group").agg(
            F.sum("size").alias("size")
        )
        routes = component_sizes.groupBy("route").agg(
            F.max(struct("size", "group"))["group"].alias("largest"),
            self._blocks(F.sum("size") - F.max("size")).alias("probe_blocks"),
        )
        unresolved_members = join_lookup(
            members, self._save(routes.filter(col("probe_blocks") > 0)), ["route"]
        )

        def hash_to_block(count_col: str) -> Column:
            return pmod(xxhash64("set"), count_col)

        probe_side = unresolved_members.filter(
            col("group") != col("largest")
        ).withColumns(
            {
                "probes": lit(True),
                "row": hash_to_block("probe_blocks"),
                "column": _explode_range("blocks"),
            }
        )
        build_side = unresolved_members.withColumns(
            {
                "probes": lit(False),
                "row": _explode_range("probe_blocks"),
                "column": hash_to_block("blocks"),
            }
        )
        tile = xxhash64("route", "row", "column").alias("tile")
        return probe_side.unionByName(build_side).select(
            tile, "set", "tokens", "group", "probes"
        )

    def _links(self, tiles: DataFrame, payloads: DataFrame) -> DataFrame:
        key_type = column_type_ddl(payloads, "document")
        find_edges = partial(_find_tile_edges, self._minhash)
        tile_payloads = tiles.join(payloads, "set")
        return self._save(
            map_groups(
                tile_payloads, ["tile"], find_edges, f"one {key_type}, other {key_type}"
            )
        )


def _find_tile_edges(minhash: MinHash, tile: pa.Table) -> ColumnBatch:
    # Probe the smallest id first so that most components form star graphs around their root.
    tile = tile.take(pc.sort_indices(pc.struct_field(tile["document"], "doc_id")))
    edges = minhash.link(
        tile["text"].to_pylist(),
        list(iter_list_views(tile["shared"].combine_chunks())),
        tile["tokens"].to_pylist(),
        tile["group"].to_numpy(),
        np.flatnonzero(tile["probes"].to_numpy()).tolist(),
    )
    src_indices, dst_indices = np.array(list(edges), np.int64).reshape(-1, 2).T
    return {
        "one": tile["document"].take(src_indices),
        "other": tile["document"].take(dst_indices),
    }
