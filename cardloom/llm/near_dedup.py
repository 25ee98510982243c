"""Near-duplicate detection using bottom-k sketches from a single hash function.

1. Link documents with identical shingle sets and keep one representative for the remaining steps.
2. Build an inverted index with prefix filtering. Near duplicates share many sketch values, and thus one
   of their rarest, so only those are indexed. This keeps common boilerplate out of the posting lists.
3. Choose the most representative member of each posting list as its hub. Lists with the same hub form
   a neighbourhood.
4. Partition each neighbourhood into bounded-size tiles that each include the hub. Within a tile, filter
   pairs by their union sketch, verify them by exact Jaccard similarity and emit only a spanning forest.
5. In multi-tile neighbourhoods, members not connected to the hub (flagged ``stray``) may still have a
   near duplicate in another tile. Prune those with too many unique shingles to match, and compare the
   rest with all other members, again tile by tile. Posting lists are never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardloom.llm.bottom_k import (
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    find_tile_components,
)
from cardloom.llm.marks import (
    ADDRESS_COLUMNS,
    with_row_addresses,
    filter_by_addresses,
    keep_priority,
    exclude_addresses,
)
from cardloom.llm.text import (
    select_id_and_text,
    map_texts,
    shingle_hashes,
    to_utf8_bytes,
)
from cardloom.operators.graph import connected_components
from cardloom.operators.joins import keyed_join
from cardloom.storage import narrow_work, stage, stage_with_count, stage_with_cleanup

# Upper bounds on the average size of one side of a tile.
TILE_DOCUMENTS = 256
TILE_SHINGLES = 200_000


def near_copies(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of near-duplicate pairs.

    Documents are compared by their distinct word shingles after ASCII lowercasing; a text shorter than
    the shingle width forms a single shingle. Every link is verified on the full shingle sets, and the
    similarity threshold is inclusive.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` in the component) and ``kept``.

    Texts that are null or have no words are never linked. Exactly one row per component is kept, even
    if its ``doc_id`` is duplicated. A null ``doc_id`` is kept only if all IDs in the component are null.
    Empty input returns no rows.
    """
    return _flag_duplicates(
        with_row_addresses(docs.select("doc_id", "text")), config
    ).drop(*ADDRESS_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by :func:`near_copies` with all columns unchanged."""
    addressed_docs = with_row_addresses(docs)
    return exclude_addresses(
        addressed_docs, _flag_duplicates(addressed_docs, config).filter("NOT kept")
    ).select("row.*")


def _flag_duplicates(addressed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    members = stage_with_cleanup(
        addressed_docs.sparkSession,
        lambda: _with_components(addressed_docs, config),
        "near-copies",
    )
    representatives = members.groupBy("component").agg(
        F.min(keep_priority()).alias("keeper")
    )
    return keyed_join(members, representatives, "component").select(
        *ADDRESS_COLUMNS,
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (keep_priority() == col("keeper")).alias("kept"),
    )


def _with_components(addressed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    spark = addressed_docs.sparkSession
    has_words = col("n_shingles") > 0
    sketches = map_texts(
        select_id_and_text(addressed_docs, *ADDRESS_COLUMNS),
        config.sketch,
        SKETCH_SCHEMA,
    )
    sketches = sketches.withColumn("node", monotonically_increasing_id())
    sketches, num_nonempty = stage_with_count(sketches, "sketches", has_words)
    with narrow_work(spark, num_nonempty * config.sketch_size):
        duplicates = stage(
            _find_identical_sets(sketches.filter(has_words)), "same-sets"
        )
        members = stage(
            _build_neighbourhoods(
                exclude_addresses(sketches.filter(has_words), duplicates), config
            ),
            "neighbourhoods",
        )
        candidate_addresses = stage(
            sketches.select("node", *ADDRESS_COLUMNS).join(
                members.select("node"), "node", "left_semi"
            ),
            "wanted",
        )

    texts = filter_by_addresses(
        addressed_docs.select(
            *ADDRESS_COLUMNS, to_utf8_bytes(col("text")).alias("text")
        ),
        candidate_addresses,
    )
    candidates = texts.join(
        filter_by_addresses(sketches, candidate_addresses), list(ADDRESS_COLUMNS)
    ).select("node", "sketch", "text")
    edges = _link_near_duplicates(
        members, stage(candidates, "candidates"), config
    ).unionByName(duplicates.select("node", "root"))

    with narrow_work(spark, num_nonempty):
        components = connected_components(edges.toDF("left", "right"))
    assignments = keyed_join(
        sketches.select(*ADDRESS_COLUMNS, "doc_id", "n_shingles", "node"),
        components,
        "node",
        left_hot={},
    )
    return assignments.withColumn("component", coalesce("component", "node")).drop(
        "node"
    )


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return rows whose shingle set duplicates that of a representative row, identified by ``root``."""
    digests = sketches.select("digest", "node", *ADDRESS_COLUMNS)
    duplicate_sets = (
        digests.groupBy("digest")
        .agg(F.min("node").alias("root"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    return keyed_join(
        digests, stage(duplicate_sets, "repeated-sets"), "digest", "inner"
    ).filter("node != root")


def _build_neighbourhoods(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``hub``, ``node`` and ``n_shingles`` rows such that any two near duplicates share a hub.

    A document belongs to at most one neighbourhood per sketch value.
    """
    sketch_values = sketches.select(
        "node", "n_shingles", explode("sketch").alias("value")
    )
    shared_values = stage(
        sketch_values.groupBy("value")
        .agg(count("*").alias("holders"))
        .filter("holders > 1"),
        "values",
    )
    overlaps = (
        keyed_join(sketch_values, shared_values, "value", "inner")
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list(struct("holders", "value")))["value"].alias(
                "rarest_first"
            ),
            F.sum("holders").alias("overlaps"),
        )
    )
    numerator, denominator = config.fraction()
    min_overlap = least(
        expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"),
        lit(config.least_overlap()),
    )
    prefix = F.slice(
        "rarest_first",
        1,
        greatest(size("rarest_first") - min_overlap + 1, lit(0)).cast("int"),
    )
    postings = stage(
        overlaps.select(
            "node", "n_shingles", "overlaps", explode(prefix).alias("value")
        ),
        "lists",
    )
    hub_node = min_by("node", struct(-col("overlaps"), "n_shingles", "node"))
    hubs = (
        postings.groupBy("value")
        .agg(hub_node.alias("hub"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    return (
        keyed_join(postings, hubs, "value", "inner")
        .select("hub", "node", "n_shingles")
        .distinct()
    )


def _link_near_duplicates(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect all near duplicates within each neighbourhood."""
    tile_counts = stage(
        members.groupBy("hub").agg(_partition_count(lit(True)).alias("parts")), "tiles"
    )
    is_hub = col("node") == col("hub")
    tile_ids = when(is_hub, sequence(lit(0), col("parts") - 1)).otherwise(
        array(_part("parts"))
    )
    tiled = _with_texts(keyed_join(members, tile_counts, "hub"), candidates).withColumn(
        "tile", explode(tile_ids)
    )
    forest = stage(
        _compare_tiles(tiled.withColumn("passive", lit(False)), config), "forest"
    )

    multi_tile_members = keyed_join(
        forest.filter(~is_hub), tile_counts.filter("parts > 1"), "hub", "left_semi"
    )
    multi_tile_members, num_disconnected = stage_with_count(
        multi_tile_members.drop("root"), "crowds", "stray"
    )
    if num_disconnected:
        eligible_members = stage(
            _prune_candidates(multi_tile_members, candidates, config), "hopeful"
        )
        forest = forest.unionByName(
            _compare_tiles(_across_tiles(eligible_members, candidates), config)
        )
    return forest.select("node", "root")


def _prune_candidates(
    multi_tile_members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members of multi-tile neighbourhoods that cannot reach the similarity threshold there.

    A shingle unique to one member adds to the union but never to the intersection. This bound prunes,
    in linear time, documents that share a common passage but have too much unique text to match.
    """
    texts = candidates.select("node", "text").join(
        multi_tile_members.select("node"), "node", "left_semi"
    )
    shingle_sets = map_texts(
        texts,
        lambda text: (shingle_hashes(text, config.width),),
        "hashes array<bigint>",
    )
    shingle_sets = stage(shingle_sets, "sets")
    by_hash = shingle_sets.select("node", explode("hashes").alias("hash")).groupBy(
        "hash"
    )
    unique_shingles = by_hash.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy("node").agg(count("*").alias("own"))
    shingle_counts = shingle_sets.select(
        "node", size("hashes").cast("bigint").alias("n_shingles")
    ).join(unique_counts, "node", "left")
    members = stage(
        multi_tile_members.join(shingle_counts.fillna(0, ["own"]), "node"),
        "own-shingles",
    )
    min_unique_counts = members.groupBy("hub").agg(
        expr("min(own) AS of_any"), expr("min(if(stray, own, NULL)) AS of_strays")
    )
    numerator, denominator = config.fraction()
    return keyed_join(members, min_unique_counts, "hub").filter(
        f"{denominator} * (n_shingles - own) >= {numerator} * (n_shingles + if(stray, of_any, of_strays))"
    )


def _across_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build tiles pairing each ``stray`` partition with itself and every later partition in its neighbourhood."""
    is_disconnected = col("stray")
    partition_counts = members.groupBy("hub").agg(
        _partition_count(is_disconnected).alias("stray_parts"),
        _partition_count(~is_disconnected).alias("other_parts"),
    )
    partition_id = when(is_disconnected, _part("stray_parts")).otherwise(
        col("stray_parts") + _part("other_parts")
    )
    partitioned = keyed_join(
        members, partition_counts.filter("stray_parts > 0"), "hub", "inner"
    ).withColumn("part", partition_id)
    paired_partitions = expr("sequence(0, stray_parts + if(stray, other_parts, 0) - 1)")
    return (
        _with_texts(partitioned, candidates)
        .withColumn("partner", explode(paired_partitions))
        .withColumn(
            "tile", array(least("part", "partner"), greatest("part", "partner"))
        )
        .withColumn("passive", col("partner") < col("part"))
    )


def _partition_count(condition: Column) -> Column:
    """Compute the number of partitions for the neighbourhood members that match ``condition``."""
    num_shingles = F.sum(when(condition, col("n_shingles")))
    num_docs = count_if(condition)
    return least(
        num_docs,
        ceil(greatest(num_docs / TILE_DOCUMENTS, num_shingles / TILE_SHINGLES)),
    )


def _part(partition_count_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(partition_count_col))


def _with_texts(members: DataFrame, candidates: DataFrame) -> DataFrame:
    return keyed_join(members, candidates, "node", "inner", left_hot={})


def _compare_tiles(tiled: DataFrame, config: SimilarityConfig) -> DataFrame:
    tiles = tiled.select(
        "hub", "tile", "passive", "node", "n_shingles", "sketch", "text"
    ).groupBy("hub", "tile")
    return tiles.applyInArrow(
        lambda tile: find_tile_components(tile, config), LINK_SCHEMA
    )
