"""Cluster similar shingle sets from their LSH band keys, using only DataFrame operations.

Two sets are linked if they share a band and their exact Jaccard similarity meets the threshold.
Groups are the connected components of *all* such links, found without materializing bucket pairs:

1. Deduplicate identical sets by digest.
2. Select a central member of each bucket as its pivot and compare the other members with it. The
   members of all buckets that share a pivot form a star.
3. If a star still spans several components, compare the members outside its largest component
   with the rest, in tiles of bounded size. That join outputs only verified similar pairs.

Bucket sizes are not capped. Hot keys only reach partial aggregations and joins that Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.llm.components import connected_components, relabel
from gustlake.llm.workspace import Workspace, get_shuffle_partitions
from gustlake.session import settings

# Approximate number of shingles on each side of a tile. Each member also adds a fixed overhead.
TILE_SHINGLES = 1 << 16
_SHINGLES_PER_MEMBER = 64

# Parity bitmap size in longs, and the minimum comparisons per member that justify building one.
_PARITY_WORDS = 16
_COMPARISONS_PER_PARITY = 12

# Approximate number of band keys per sorted batch (`lot`), and bytes of band keys per task.
LOT_KEYS = 1 << 16
_TASK_BYTES = 16 << 20
_BYTES_PER_KEY = 8


def with_group_leaders(
    sketches: DataFrame,
    order: Sequence[str],
    fetch_contents: Callable[[DataFrame], DataFrame],
    threshold: float,
    workspace: Workspace,
    to_shingles: Callable[[Column], Column] = lambda content: content,
    sketch_settings: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add `leader`, the minimum struct of the `order` columns in each group, or null for singletons.

    `sketches` contains the `order` columns and each set's `digest` and `bands`. Rows with a null
    digest are excluded from matching. Sets are loaded on demand because few are ever compared:
    `fetch_contents` receives the candidates' `item` and `order` columns, and returns `item` and a
    `content` column that `to_shingles` converts to an array of shingle hashes. `sketch_settings`
    apply to the session while the sketches are computed. The result reads from the workspace.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be above 0 and at most 1: {threshold}")
    numbered = sketches.withColumn("item", F.monotonically_increasing_id())
    sketch_conf = {"parquet.block.size": _TASK_BYTES, **(sketch_settings or {})}
    with settings(sketches.sparkSession, sketch_conf):
        sketches, key_count = workspace.keep_with_total(numbered, F.array_size("bands"))
    valid_sketches = sketches.filter(F.col("digest").isNotNull())
    exact_duplicates = workspace.lookup(
        _find_exact_duplicates(valid_sketches, workspace)
    )
    deduplicated = valid_sketches.join(
        exact_duplicates.filter("item != root"), "item", "left_anti"
    )

    stars = workspace.keep(_assign_bucket_pivots(deduplicated, key_count, workspace))
    candidates = workspace.lookup(
        stars.selectExpr("explode(array(item, pivot)) AS item").distinct()
    )
    contents = fetch_contents(
        sketches.select("item", *order).join(candidates, "item", "left_semi")
    )
    contents = workspace.keep(contents.dropDuplicates(["item"]))
    comparisons = workspace.keep(
        _compare_with_pivots(stars, contents, to_shingles, threshold)
    )

    pivot_links = comparisons.filter("is_similar").selectExpr("item", "pivot AS other")
    pivot_components = workspace.lookup(connected_components(pivot_links, workspace))
    members = relabel(
        comparisons.withColumn("root", F.col("item")), "root", pivot_components
    )
    member_links = _find_links_within_stars(members, threshold, workspace)
    merged_components = workspace.lookup(connected_components(member_links, workspace))

    linked = (
        exact_duplicates.union(pivot_components)
        .union(merged_components)
        .select("item")
        .distinct()
    )
    grouped = linked.withColumn("root", F.col("item"))
    for root_mapping in (exact_duplicates, pivot_components, merged_components):
        grouped = relabel(grouped, "root", root_mapping)
    grouped = sketches.join(workspace.lookup(grouped), "item", "left")
    leaders = grouped.dropna(subset="root").groupBy("root").agg(F.min(F.struct(*order)))
    return grouped.join(
        workspace.lookup(leaders.toDF("root", "leader")), "root", "left"
    )


def _find_exact_duplicates(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `item` and `root` for each set whose digest occurs more than once."""
    groups = sketches.groupBy("digest").agg(
        F.min("item").alias("root"), F.count("*").alias("rows")
    )
    duplicate_digests = workspace.lookup(groups.filter("rows > 1").drop("rows"))
    return sketches.join(duplicate_digests, "digest").select("item", "root")


def _assign_bucket_pivots(
    sketches: DataFrame, key_count: int, workspace: Workspace
) -> DataFrame:
    """Return `item`, `pivot` and `band_bits`, a bitmask of the bands where the item has that pivot.

    A bucket's pivot is the member with the largest total bucket size. Among edited copies this is
    the source text, which most copies are similar to. Bands 64 apart share a bit, which can only
    add candidates.
    """
    band_keys = sketches.select("item", F.posexplode("bands").alias("band", "key"))
    band_keys = band_keys.selectExpr("item", "band", "key ^ band AS bucket")
    shared_buckets = find_shared_buckets(band_keys, key_count, workspace)
    centrality = F.sum("count").over(Window.partitionBy("item"))
    members = workspace.keep(
        band_keys.join(shared_buckets, "bucket").withColumn("centrality", centrality)
    )
    pivot = F.max(F.struct("centrality", "item"))["item"].alias("pivot")
    return (
        members.join(workspace.lookup(members.groupBy("bucket").agg(pivot)), "bucket")
        .filter("item != pivot")
        .groupBy("item", "pivot")
        .agg(F.expr("bit_or(shiftleft(1L, band)) AS band_bits"))
    )


def find_shared_buckets(
    band_keys: DataFrame, key_count: int, workspace: Workspace
) -> DataFrame:
    """Return each `bucket` that occurs more than once in about `key_count` rows, with its `count`.

    Almost all buckets occur once and are much cheaper to process in a sorted array than as
    separate rows and groups, so they are hashed into batches. A skewed batch that exceeds twice
    the target size uses a regular count aggregation instead, which keeps array sizes bounded.
    """
    spark = band_keys.sparkSession
    num_batches = key_count // LOT_KEYS + 1
    batched = band_keys.select(
        "bucket", F.pmod(F.xxhash64("bucket"), F.lit(num_batches)).alias("lot")
    )
    with settings(spark, {"spark.sql.codegen.aggregate.map.twolevel.enabled": True}):
        skewed = workspace.lookup(
            batched.groupBy("lot").count().filter(f"count > {2 * LOT_KEYS}")
        )
    skewed_counts = (
        batched.join(skewed, "lot", "left_semi")
        .groupBy("bucket")
        .count()
        .filter("count > 1")
    )
    regular_counts = (
        batched.join(skewed, "lot", "left_anti")
        .groupBy("lot")
        .agg(F.sort_array(F.collect_list("bucket")).alias("keys"))
        .selectExpr(
            "inline(arrays_zip(keys, slice(keys, 2, size(keys)))) AS (bucket, next)"
        )
        .filter("bucket = next")
        .groupBy("bucket")
        .agg((F.count("*") + 1).alias("count"))
    )
    num_partitions = max(
        get_shuffle_partitions(spark), key_count * _BYTES_PER_KEY // _TASK_BYTES
    )
    # Batches are collected on the heap, so limit task input size on both sides of the shuffle.
    aggregation_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": num_batches + 1,
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    with settings(spark, aggregation_conf):
        return workspace.lookup(regular_counts.union(skewed_counts))


def _compare_with_pivots(
    stars: DataFrame,
    contents: DataFrame,
    to_shingles: Callable[[Column], Column],
    threshold: float,
) -> DataFrame:
    """Add `size`, `is_similar` and `difference`, the symmetric difference of item and pivot."""
    item_set = F.col("own")
    pivot_set = F.col("central")
    return (
        stars.join(contents.hint("merge"), "item")
        .join(contents.toDF("pivot", "pivot_content").hint("merge"), "pivot")
        .withColumn("own", to_shingles(F.col("content")))
        .withColumn("central", F.array_distinct(to_shingles(F.col("pivot_content"))))
        .withColumns(
            {
                "added": F.array_except(item_set, pivot_set),
                "lost": F.array_except(pivot_set, item_set),
            }
        )
        .withColumn("size", F.size(pivot_set) + F.size("added") - F.size("lost"))
        .withColumn("difference", F.concat("added", "lost"))
        .withColumn("sizes", F.col("size") + F.size(pivot_set))
        .withColumn(
            "is_similar", _is_similar(F.col("sizes"), F.size("difference"), threshold)
        )
        .select(*stars.columns, "size", "is_similar", "difference")
    )


def _find_links_within_stars(
    members: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return the links (`item`, `other`) between components that do not go through a pivot.

    The symmetric difference of two members equals the symmetric difference of their `difference`
    arrays, so those short arrays are enough to compute their exact similarity.
    """
    members = members.join(workspace.lookup(_find_unresolved_stars(members)), "pivot")
    use_parity = F.col("strays") >= _COMPARISONS_PER_PARITY
    members = members.withColumn(
        "parity", F.when(use_parity, _build_parity_bitmap(F.col("difference")))
    )
    # The bitmap is read for every pair, and columns are much cheaper to access than array elements.
    parity_cols = {
        f"word_{n}": F.coalesce(F.get("parity", n), F.lit(0))
        for n in range(_PARITY_WORDS)
    }
    members = members.withColumns(parity_cols).drop("parity")

    def assign_tiles(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        block = F.pmod(F.xxhash64("item"), F.col(f"{hashed_col}s"))
        all_blocks = F.explode(F.sequence(F.lit(0), F.col(f"{exploded_col}s") - 1))
        return df.withColumn(hashed_col, block).withColumn(exploded_col, all_blocks)

    unresolved = assign_tiles(
        members.filter("root != main_root"), "stray_block", "member_block"
    ).alias("a")
    all_members = assign_tiles(members, "member_block", "stray_block").alias("b")
    is_candidate = F.expr(
        """a.pivot = b.pivot AND a.stray_block = b.stray_block AND a.member_block = b.member_block
        AND (b.root = b.main_root OR b.root < a.root) AND (a.band_bits & b.band_bits) != 0"""
    )
    total_size = F.expr("a.size + b.size")
    hamming_distance_sql = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in parity_cols
    )
    passes_prefilter = _is_similar(total_size, F.expr(hamming_distance_sql), threshold)
    difference_size = F.expr(
        "size(a.difference) + size(b.difference)"
        " - 2 * size(array_intersect(a.difference, b.difference))"
    )
    is_link = (
        is_candidate
        & passes_prefilter
        & _is_similar(total_size, difference_size, threshold)
    )
    links = unresolved.join(all_members.hint("merge"), is_link)
    return links.selectExpr("a.root AS item", "b.root AS other").distinct()


def _find_unresolved_stars(members: DataFrame) -> DataFrame:
    """Return each multi-component star's largest component, row count outside it and block counts."""
    weight = F.sum(F.size("difference") + _SHINGLES_PER_MEMBER).alias("weight")
    components = members.groupBy("pivot", "root").agg(
        weight, F.count("*").alias("rows")
    )
    stars = components.groupBy("pivot").agg(
        F.expr("max_by(root, weight) AS main_root"),
        F.expr("sum(rows) - max_by(rows, weight) AS strays"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {TILE_SHINGLES}) AS stray_blocks"),
        F.expr(f"ceil(sum(weight) / {TILE_SHINGLES}) AS member_blocks"),
    )
    return stars.filter("strays > 0")


def _build_parity_bitmap(shingles: Column) -> Column:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference, which prunes most pairs.
    """

    def build_word(index: Column) -> Column:
        def flip_bit(bits: Column, shingle: Column) -> Column:
            bit_index = F.shiftrightunsigned(shingle, 58).cast("int")
            return bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )

        word_shingles = F.filter(
            shingles, lambda shingle: shingle.bitwiseAND(_PARITY_WORDS - 1) == index
        )
        return F.aggregate(word_shingles, F.lit(0).cast("long"), flip_bit)

    return F.transform(F.expr(f"sequence(0L, {_PARITY_WORDS - 1}L)"), build_word)


def _is_similar(
    total_size: Column, difference_size: Column, threshold: float
) -> Column:
    """Check the Jaccard threshold in integer arithmetic. `total_size` is the sum of both set sizes."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    difference_factor = ratio.denominator + ratio.numerator
    size_factor = ratio.denominator - ratio.numerator
    return (
        difference_size.cast("long") * difference_factor
        <= total_size.cast("long") * size_factor
    )
