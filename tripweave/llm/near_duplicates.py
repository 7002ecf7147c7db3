"""Near-duplicate detection with SetSketch: LSH banding, likelihood estimation, verification and connected components.

1. Sketch every text. Texts with identical shingle sets are linked to the first one, their representative.
2. Sketches that match in a band share a bucket. Buckets with overlapping documents are merged into a cell, so a
   text is shuffled once for all its bands and candidate pairs are never materialised as rows.
3. Pack or split cells into tiles of bounded size. Each task estimates and verifies the candidates of one tile,
   and returns only the edges needed to connect them.
4. Splitting a cell can miss edges between its components. Prune texts that overlap too little with other
   components, then compare the rest across pairs of chunks, so the size limit never drops a candidate.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tripweave.llm.columns import text_or_empty
from tripweave.llm.corpus import read_corpus
from tripweave.llm.similarity import EDGE_DDL, SHINGLES_DDL, SKETCH_DDL, Similarity
from tripweave.operators.graphs import connected_components, distinct_nodes
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import collect_aggregates
from tripweave.workspace import spilled

# A text's weight is 1 + n_shingles / _SHINGLES_PER_WEIGHT, which bounds both the row count and byte size of a tile.
_SHINGLES_PER_WEIGHT = 2048
_SMALL_CELLS_PER_TILE = 8
_PIVOTS_PER_CELL = 8


def near_duplicate_classes(
    documents: DataFrame, similarity: Similarity = Similarity(), tile_weight: int = 512
) -> DataFrame:
    """Cluster texts that match under `similarity`, directly or transitively.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest ID in the cluster) and
    `kept` (whether the row has that ID). `tile_weight` is the approximate number of texts a task compares at a
    time; it does not affect the result.

    Text that is null or has no words has no shingles and never matches. Rows with a null ID never match either,
    and are kept with a null `component_id`. Rows with the same ID form one node, linked by any of their texts. Long
    texts are not truncated. Empty input gives empty output, and other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = spilled(texts.mapInArrow(similarity.sketch_texts, SKETCH_DDL))
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = eligible.groupBy("set_digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    eligible = Lookup(spilled(digest_groups.where("copies > 1")), ["set_digest"]).join(
        eligible, "left"
    )
    is_duplicate = coalesce(col("doc_id") > col("first_id"), lit(False))

    cells = _assign_cells(eligible.where(~is_duplicate), similarity, tile_weight)
    tiles = (
        Lookup(_assign_initial_tiles(cells, tile_weight), ["doc_id"])
        .join(texts)
        .withColumn("label", col("doc_id"))
    )
    labels = _build_component_lookup(
        _find_similarity_edges(tiles, similarity).union(
            eligible.where(is_duplicate).select("doc_id", "first_id")
        )
    )
    clusters = _relabel_components(
        sketches.select("doc_id", "n_shingles", col("doc_id").alias("label")), labels
    )

    oversized = cells.where(col("load") > tile_weight).select(
        "cell", "doc_id", "weight", col("doc_id").alias("label")
    )
    if not oversized.isEmpty():
        members = spilled(
            Lookup(spilled(_relabel_components(oversized, labels)), ["doc_id"]).join(
                texts
            )
        )
        tiles = _assign_remaining_tiles(
            _filter_candidate_members(members, similarity), tile_weight
        )
        clusters = _relabel_components(
            clusters, _build_component_lookup(_find_similarity_edges(tiles, similarity))
        )
    is_canonical = col("doc_id").eqNullSafe(col("label"))
    return clusters.select(
        "doc_id",
        "n_shingles",
        col("label").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the original rows that `near_duplicate_classes` marks as kept, deduplicated by ID and text."""
    clusters = near_duplicate_classes(documents, similarity).dropna(subset="doc_id")
    duplicate_ids = (
        clusters.groupBy("doc_id", "kept").count().where("count > 1 OR NOT kept")
    )
    duplicate_lookup = Lookup(spilled(duplicate_ids.drop("count")), ["doc_id"])
    flagged = duplicate_lookup.join(
        documents.select("doc_id", struct("*").alias("document")), "left"
    )
    retained = flagged.where("kept IS NULL").select("document.*")
    if duplicate_lookup.table.where("kept").isEmpty():
        return retained
    return retained.union(
        flagged.where("kept").select("document.*").dropDuplicates(["doc_id", "text"])
    )


def _assign_cells(
    sketches: DataFrame, similarity: Similarity, tile_weight: int
) -> DataFrame:
    """Assign each `doc_id` and its `weight` to every `cell` where it shares a bucket. `load` is the total cell weight.

    A bucket's leader is its smallest document ID, and its cell is keyed by the smallest ID that shares any bucket
    with that leader. Oversized buckets, such as those from boilerplate, get separate cells so that they do not
    absorb small buckets.
    """
    size = similarity.sketcher.band_size
    bands = range(similarity.sketcher.bands)
    band_keys = array(
        *(
            xxhash64(lit(band), substring("registers", band * size + 1, size))
            for band in bands
        )
    )
    weight = 1 + col("n_shingles") / _SHINGLES_PER_WEIGHT
    banded = sketches.select(
        "doc_id", weight.alias("weight"), explode(band_keys).alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last"),
        (F.sum("weight") > tile_weight).alias("crowded"),
    )
    shared_buckets = Lookup(
        spilled(buckets.where("leader < last").drop("last")), ["bucket"]
    )
    leaders = spilled(shared_buckets.join(banded).drop("bucket").distinct())
    roots = (
        leaders.groupBy("crowded", "doc_id")
        .agg(F.min("leader").alias("head"))
        .withColumnRenamed("doc_id", "leader")
    )
    with_roots = Lookup(spilled(roots), ["crowded", "leader"]).join(leaders)
    members = spilled(
        with_roots.select(
            xxhash64("crowded", "head").alias("cell"), "doc_id", "weight"
        ).distinct()
    )
    cell_stats = members.groupBy("cell").agg(
        F.sum("weight").alias("load"), count("*").alias("n_members")
    )
    return Lookup(spilled(cell_stats), ["cell"]).join(members)


def _assign_initial_tiles(cells: DataFrame, tile_weight: int) -> DataFrame:
    """Map each `doc_id` to its `tile`s. Small cells share a tile; split cells replicate a few pivots to all chunks."""
    is_small = col("load") * _SMALL_CELLS_PER_TILE <= tile_weight
    (small_load,) = collect_aggregates(
        cells.where(is_small), zeroifnull(F.sum("weight"))
    )
    n_shared_tiles = max(
        math.ceil(small_load / tile_weight),
        cells.sparkSession.sparkContext.defaultParallelism,
    )
    n_chunks = ceil(col("load") / tile_weight)
    is_pivot = pmod(xxhash64("cell", "doc_id"), "n_members") < _PIVOTS_PER_CELL
    chunks = when(is_pivot, sequence(lit(0), n_chunks - 1)).otherwise(
        array(_chunk_id(n_chunks))
    )
    tile = when(is_small, pmod("cell", lit(n_shared_tiles))).otherwise(
        xxhash64("cell", "chunk")
    )
    return cells.withColumn("chunk", explode(chunks)).select(
        "doc_id", tile.alias("tile")
    )


def _filter_candidate_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep members that share enough shingles with other components in their cell to possibly match one."""
    doc_sets = members.select("cell", "doc_id", "label", "text").mapInArrow(
        similarity.list_shingles, SHINGLES_DDL
    )
    size = F.size("shingles").alias("size")
    shingles = doc_sets.select(
        "cell", "doc_id", "label", size, explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("cell", "shingle").agg(
        (F.min("label") < F.max("label")).alias("differ")
    )
    shared_shingles = Lookup(
        spilled(shingle_flags.where("differ").drop("differ")), ["cell", "shingle"]
    )
    counts = (
        shared_shingles.join(shingles, "semi").groupBy("cell", "doc_id", "size").count()
    )
    candidates = counts.where(
        similarity.reaches(col("count"), col("size").cast("long"))
    ).select("cell", "doc_id")
    return Lookup(spilled(candidates), ["cell", "doc_id"]).join(members, "semi")


def _assign_remaining_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles that compare each member outside its cell's largest component (the core) with all other members.
    The core is not compared with itself, so its cost is proportional to its size times the non-core member count.
    """
    components = members.groupBy("cell", "label").agg(F.sum("weight").alias("load"))
    cells = components.groupBy("cell").agg(
        F.max(struct("load", "label")).alias("core"), F.sum("load").alias("load")
    )
    with_core = Lookup(spilled(cells.where("core.load < load")), ["cell"]).join(members)
    in_core = col("label") == col("core.label")
    n_core_chunks = ceil(col("core.load") / tile_weight)
    n_other_chunks = ceil((col("load") - col("core.load")) / tile_weight)
    chunk = when(in_core, n_other_chunks + _chunk_id(n_core_chunks)).otherwise(
        _chunk_id(n_other_chunks)
    )
    partner_chunks = sequence(
        lit(0), n_other_chunks + when(in_core, 0).otherwise(n_core_chunks) - 1
    )
    tile = xxhash64("cell", least(chunk, "partner"), greatest(chunk, "partner"))
    return with_core.withColumn("partner", explode(partner_chunks)).withColumn(
        "tile", tile
    )


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_chunks)


def _find_similarity_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    # Tiles are compute-heavy for their byte size, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (
        tiles.select("tile", "label", "text")
        .repartition(n_partitions, "tile")
        .groupBy("tile")
    )
    return grouped.applyInArrow(lambda tile: similarity.link_tile(tile), EDGE_DDL)


def _build_component_lookup(edges: DataFrame) -> Lookup:
    edges = spilled(edges)
    components = connected_components(distinct_nodes(edges), edges).where(
        "lowest < node"
    )
    return Lookup(
        spilled(components.select(col("node").alias("label"), "lowest")), ["label"]
    )


def _relabel_components(df: DataFrame, components: Lookup) -> DataFrame:
    return (
        components.join(df, "left")
        .withColumn("label", coalesce("lowest", "label"))
        .drop("lowest")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster, at 80% similarity over 4-word shingles, and whether the document is kept."""
    return near_duplicate_classes(
        read_corpus(spark, data_dir, "documents"), Similarity(shingle_words=4)
    )
