"""Exact Jaccard self-join on word shingles, computed as a blocked product of the document-by-shingle matrix.

For the incidence matrix ``A``, ``A @ A.T`` holds all pairwise overlaps. The full product is never materialized:

1. Deduplication: documents with identical shingle sets become one row. Columns unique to one document are dropped.
2. Prefix filtering: a row of ``n`` shingles needs an overlap of ``threshold * n``, so it is dropped if it has fewer
   shared columns. Any match must overlap its prefix, the rarest columns in excess of that minimum.
3. Blocking: rows are grouped into blocks of bounded size. A tile is the product of two blocks, restricted to the
   rows whose prefixes overlap the other block.
4. Skew handling: an oversized group, such as near duplicates or pages from one template, spans many blocks. Size
   bounds prove that some of its rows all link to each other and that others never do, so tiles within either subset
   are skipped.
5. Verification: each tile accumulates its overlaps in one task and keeps the pairs that meet the threshold. It emits
   only per-row link counts and a spanning forest, never the pairs themselves.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from stayflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    factorize,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from stayflow.llm.frames import (
    apply_join_hint,
    choose_num_buckets,
    assign_buckets,
    checkpoint,
    deduplicate_by_key,
    map_batches,
    map_documents,
    map_groups,
    pack_by_address,
    total,
)
from stayflow.llm.texts import Texts, compute_shingle_sets
from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.operators.components import connected_components
from stayflow.scratch import release_materialized

STRIPE_BYTES = 4 << 20
BLOCK_ROWS = 1024
MAX_BLOCK_ENTRIES = 1 << 19
PRODUCTS_AT_ONCE = 1 << 20
ENTRIES_SCHEMA = "columns binary, docs binary, holders binary"
IS_OVERSIZED_GROUP = "home.lanes > 1"

# Label kinds: nothing is known (OPEN), the label's rows are connected (UNITED), or no two rows of this kind link (APART).
OPEN, UNITED, APART = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, and a shorter text is a single shingle. Words are split on ASCII
    whitespace, with A-Z lowercased.
    """

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``n_links`` is the number of other
    documents directly linked to it. The threshold is inclusive. Null texts and texts without words have no shingles
    and no links. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest text.
    Near duplicates whose links cannot be inferred from size bounds are compared with their whole group to count
    links. Use ``near_duplicate_groups`` to avoid that cost.
    """
    doc_to_row, matrix = _build_shingle_matrix(docs, similarity)
    assignments = _assign_blocks(matrix, _label_by_prefix(matrix))
    links = []
    if not assignments.filter(IS_OVERSIZED_GROUP).isEmpty():
        links.append(
            _find_core_links(
                matrix.join(assignments.filter(IS_OVERSIZED_GROUP), "row"), similarity
            )
        )
        cores = links[0].select("row", "root")
        assignments = _assign_blocks(
            matrix, _split_oversized_groups(matrix, assignments, cores, similarity)
        )
    links.append(
        _compute_links(
            matrix, _find_candidate_blocks(matrix, assignments), lit(True), similarity
        )
    )
    release_materialized(matrix, assignments)
    link_counts = union_by_name(links).groupBy("row").agg(F.sum("links").alias("links"))
    # Exact duplicates share one row, a hot key. Spark handles that skew in one join, but not in two consecutive joins.
    joined = lookup_join(
        doc_to_row,
        checkpoint(_with_components(link_counts, union_by_name(links))),
        "row",
    )
    component_id = coalesce("component_id", "row")
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        n_links.alias("n_links"),
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``jaccard_join`` output without ``n_links``, at a cost linear in the size of a near-duplicate group.

    Rows in an oversized group are first compared with just one of its blocks, which connects most of the group.
    Tiles within an already connected component cannot change the result, so they are skipped.
    """
    doc_to_row, matrix = _build_shingle_matrix(docs, similarity)
    assignments = _assign_blocks(matrix, _label_by_prefix(matrix))
    links = []
    oversized = assignments.filter(IS_OVERSIZED_GROUP).withColumn("met", array("home"))
    if not oversized.isEmpty():
        links.append(
            _compute_links(
                matrix, oversized, expr("own.lane = 0 OR other.lane = 0"), similarity
            )
        )
        assignments = _assign_blocks(
            matrix,
            _split_oversized_groups(
                matrix,
                assignments,
                _find_large_components(assignments, links[0]),
                similarity,
            ),
        )
    links.append(
        _compute_links(
            matrix, _find_candidate_blocks(matrix, assignments), lit(True), similarity
        )
    )
    release_materialized(matrix, assignments)
    return _with_components(doc_to_row, union_by_name(links)).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns. Rows with a null id are kept."""
    duplicate_ids = checkpoint(
        near_duplicate_groups(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated = deduplicate_by_key(docs).join(
        apply_join_hint(duplicate_ids, lit(32)), "doc_id", "left_anti"
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _build_shingle_matrix(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-``row`` mapping, and the matrix rows that could have a link with their shared ``columns``."""
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    shingle_words = similarity.shingle_words
    digests = checkpoint(
        map_documents(
            docs,
            partial(_compute_shingle_digests, shingle_words),
            "doc_id long, n_shingles long, digest binary",
        )
    )
    digest_groups = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("row"), count("*").alias("n"))
    )
    defaults = {"row": coalesce("row", "doc_id"), "copies": coalesce("n", lit(1))}
    doc_to_row = checkpoint(
        lookup_join(digests, digest_groups, "digest")
        .withColumns(defaults)
        .drop("digest", "n")
    )
    release_materialized(digests)

    buckets = choose_num_buckets(docs.sparkSession, total(doc_to_row, "n_shingles"))
    # Sort so that a retried task splits its documents into the same stripes.
    entries = map_documents(
        docs.sortWithinPartitions("doc_id"),
        partial(_bucket_entries_by_column, shingle_words, buckets),
        f"address int, {ENTRIES_SCHEMA}, stripe long",
        STRIPE_BYTES,
    )
    shared_entries = checkpoint(
        map_groups(entries, _filter_shared_columns, f"address long, {ENTRIES_SCHEMA}")
    )
    matrix = map_groups(
        shared_entries, _build_stripe_rows, "doc_id long, columns array<long>"
    )
    numerator, denominator = similarity.ratio
    prefix_length = expr(
        f"size(columns) - ({numerator} * n_shingles + {denominator - 1}) div {denominator} + 1"
    )
    matrix = matrix.join(doc_to_row.filter("doc_id = row"), "doc_id").withColumn(
        "prefix", prefix_length.cast("int")
    )
    matrix = checkpoint(
        matrix.filter("prefix > 0")
        .withColumn("prefix", F.slice("columns", 1, "prefix"))
        .drop("doc_id")
    )
    release_materialized(shared_entries)
    return doc_to_row, matrix


def _compute_shingle_digests(
    shingle_words: int, doc_ids: np.ndarray, texts: Texts
) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    digest_halves = np.stack(
        [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)],
        axis=1,
    )
    digests = to_binary_array(digest_halves.ravel(), 2 * np.arange(len(offsets)))
    return pa.record_batch(
        {"doc_id": doc_ids, "n_shingles": np.diff(offsets), "digest": digests}
    )


def _bucket_entries_by_column(
    shingle_words: int, buckets: int, doc_ids: np.ndarray, texts: Texts
) -> pa.RecordBatch:
    """Bucket the entries of a matrix stripe (a few megabytes of documents) to count document frequency per column.

    One entry per column goes to that column's bucket, with the stripe's document frequency in ``holders``. The rest
    are bucketed by document with a count of zero, so a shingle common to all documents does not cause skew.
    """
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    docs = doc_ids[offsets_to_segment_ids(offsets)]
    column_order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[column_order])
    doc_freqs = np.zeros(len(shingles), np.uint8)
    doc_freqs[column_order[run_offsets[:-1]]] = np.minimum(np.diff(run_offsets), 255)
    bucket_ids = assign_buckets(
        np.where(doc_freqs > 0, shingles, mix64(docs.view(np.uint64))), buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    batch = pack_by_address(
        bucket_ids[order],
        columns=shingles[order],
        docs=docs[order],
        holders=doc_freqs[order],
    )
    return batch.append_column("stripe", pa.array(np.full(len(batch), doc_ids[0])))


def _filter_shared_columns(bucket: pa.Table) -> pa.RecordBatch:
    """Keep the entries of columns that occur in multiple documents, and repack them by source stripe."""
    columns = from_binary_array(bucket["columns"], np.uint64)
    doc_freqs = from_binary_array(bucket["holders"], np.uint8)
    stripes = np.repeat(
        bucket["stripe"].to_numpy(),
        [len(value.as_buffer()) for value in bucket["holders"]],
    )
    order = np.argsort(columns)
    run_offsets = find_run_offsets(columns[order])
    totals = np.empty(len(columns), np.uint32)
    totals[order] = np.repeat(
        segment_sums(doc_freqs[order].astype(np.int64), run_offsets).clip(max=1 << 31),
        np.diff(run_offsets),
    )
    is_shared = (totals > 1) | (doc_freqs == 0)
    docs = from_binary_array(bucket["docs"], np.int64)[is_shared]
    return pack_by_address(
        stripes[is_shared],
        columns=columns[is_shared],
        docs=docs,
        holders=(totals * (doc_freqs > 0))[is_shared],
    )


def _build_stripe_rows(stripe: pa.Table) -> pa.RecordBatch:
    """Return each document's shared columns in a globally consistent order: by ascending frequency, then by hash."""
    columns, column_codes = factorize(from_binary_array(stripe["columns"], np.int64))
    freq_order = np.argsort(
        np.bincount(column_codes, from_binary_array(stripe["holders"], np.uint32)),
        kind="stable",
    )
    doc_ids, rows = factorize(from_binary_array(stripe["docs"], np.int64))
    rows, ranks = np.divmod(
        np.sort(rows * len(columns) + np.argsort(freq_order)[column_codes]),
        len(columns),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "columns": to_list_array(
                columns[freq_order][ranks], find_run_offsets(rows)
            ),
        }
    )


def _make_label(name: Column, kind: int) -> Column:
    return struct(name.alias("name"), lit(kind).alias("kind"))


def _label_by_prefix(matrix: DataFrame) -> DataFrame:
    """Label each row with the smallest row id that shares a prefix column, to co-locate near duplicates in blocks."""
    entries = matrix.select("row", explode("prefix").alias("column"))
    joined = lookup_join(
        entries,
        entries.groupBy("column").agg(F.min("row").alias("smallest")),
        "column",
        how="inner",
    )
    return joined.groupBy("row").agg(
        _make_label(F.min("smallest"), OPEN).alias("label")
    )


def _find_core_links(oversized: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``row``, ``root`` and ``links`` for each oversized group's core: rows guaranteed to form a clique.

    A column is typical if most rows in the group have it. Two rows with ``a`` and ``b`` of the ``c`` typical columns
    overlap in at least ``a + b - c``. If this bound meets the threshold for each row paired with itself, it also
    meets it for the pair.
    """
    entries = oversized.select(
        "home", "row", "n_shingles", "copies", explode("columns").alias("column")
    )
    typical_columns = checkpoint(
        entries.groupBy("home", "column")
        .count()
        .filter("2 * count > home.members")
        .drop("count")
    )
    by_row = lookup_join(
        entries, typical_columns, "home", "column", how="inner"
    ).groupBy("home", "row", "n_shingles", "copies")
    counts = lookup_join(
        by_row.count(),
        typical_columns.groupBy("home").agg(count("*").alias("typical")),
        "home",
    )
    core = checkpoint(
        counts.filter(
            _meets_threshold_at_same_size(expr("2 * count - typical"), similarity)
        )
    )
    core_stats = core.groupBy("home").agg(
        F.min("row").alias("root"), F.sum("copies").alias("documents")
    )
    release_materialized(typical_columns)
    return lookup_join(core, core_stats, "home").select(
        "row", "root", expr("documents - copies AS links")
    )


def _meets_threshold_at_same_size(
    overlap: Column, similarity: SimilarityConfig
) -> Column:
    """Return whether ``overlap`` meets the Jaccard threshold for two rows of ``n_shingles`` each."""
    numerator, denominator = similarity.ratio
    return overlap.cast("long") * (numerator + denominator) >= 2 * numerator * col(
        "n_shingles"
    )


def _find_large_components(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``row`` and ``root`` for components larger than a block. Smaller ones would only fragment the blocks."""
    components = _with_components(assignments, links).select(
        "row", col("component_id").alias("root")
    )
    return (
        lookup_join(components, components.groupBy("root").count(), "root")
        .filter(col("count") > BLOCK_ROWS)
        .drop("count")
    )


def _split_oversized_groups(
    matrix: DataFrame,
    assignments: DataFrame,
    connected: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Assign separate labels to the ``connected`` rows of each ``root`` and to each oversized group's ``APART`` rows.

    ``APART`` rows have too few shared columns to link to a row of equal or greater size, so no two of them can link.
    """
    sizes = matrix.select("row", "n_shingles", size("columns").alias("shared"))
    is_below_threshold = expr(IS_OVERSIZED_GROUP) & ~_meets_threshold_at_same_size(
        col("shared"), similarity
    )
    label = (
        when(col("root").isNotNull(), _make_label(col("root"), UNITED))
        .when(is_below_threshold, _make_label(col("home.label.name"), APART))
        .otherwise(col("home.label"))
    )
    return (
        sizes.join(assignments, "row")
        .join(connected, "row", "left")
        .select("row", label.alias("label"))
    )


def _assign_blocks(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's group (``home``): its label, block count (``lanes``) and row count (``members``).

    A block is identified by a label and a salt (``lane``). The block count is chosen to keep blocks within size limits.
    """
    labels = labels.join(matrix.select("row", size("columns").alias("entries")), "row")
    num_blocks = ceil(
        greatest(count("*") / BLOCK_ROWS, F.sum("entries") / MAX_BLOCK_ENTRIES)
    )
    sizes = labels.groupBy("label").agg(
        num_blocks.alias("lanes"), count("*").alias("members")
    )
    return checkpoint(
        lookup_join(labels, sizes, "label").select(
            "row", struct("label", "lanes", "members").alias("home")
        )
    )


def _find_candidate_blocks(matrix: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each row's group (``home``) and the groups its prefix overlaps (``met``), except those resolved by labels."""
    entries = matrix.join(assignments, "row").select(
        "row", "home", explode("prefix").alias("column")
    )
    inverted_index = entries.groupBy("column").agg(
        sort_array(collect_set("home")).alias("met")
    )
    candidate_groups = array_distinct(flatten(collect_set("met")))
    candidates = (
        lookup_join(entries, inverted_index, "column", how="inner")
        .groupBy("row", "home")
        .agg(candidate_groups.alias("met"))
    )
    return candidates.withColumn(
        "met",
        F.filter(
            "met",
            lambda group: ~_is_resolved_by_labels(col("home.label"), group["label"]),
        ),
    )


def _is_resolved_by_labels(own: Column, other: Column) -> Column:
    return ((own == other) & (own["kind"] == UNITED)) | (
        (own["kind"] == APART) & (other["kind"] == APART)
    )


def _compute_links(
    matrix: DataFrame,
    candidates: DataFrame,
    tile_filter: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute ``row``, ``root`` and ``links`` for the tiles whose ``own`` and ``other`` blocks satisfy ``tile_filter``."""
    own = struct("home.label", pmod(xxhash64("row"), "home.lanes").alias("lane"))
    replicated = (
        matrix.join(candidates, "row")
        .withColumn("host", explode("met"))
        .filter("host != home OR home.members > 1")
        .withColumn("lane", explode(sequence(lit(0), col("host.lanes") - 1)))
        .withColumns({"own": own, "other": struct("host.label", "lane")})
        .filter(tile_filter)
    )
    tiles = replicated.select(
        to_json(array(least("own", "other"), greatest("own", "other"))).alias("tile"),
        expr("own <= other AS is_left"),
        expr("own >= other AS is_right"),
        *("row", "n_shingles", "copies", "columns"),
    )
    task = partial(_multiply_tiles, similarity.ratio)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return checkpoint(
        map_batches(sorted_tiles, task, "row long, root long, links long")
    )


def _multiply_tiles(ratio: tuple[int, int], batches):
    """Yield the links of each tile. A batch usually holds many small tiles, and its last may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_offsets = find_run_offsets(
            rows["tile"].dictionary_encode().indices.to_numpy()
        )
        *tiles, last_tile = (
            rows[start:stop] for start, stop in zip(tile_offsets[:-1], tile_offsets[1:])
        )
        pending = [last_tile]
        if tiles:
            yield pa.concat_batches(
                [_compute_tile_links(ratio, tile) for tile in tiles]
            )
    yield from (_compute_tile_links(ratio, tile) for tile in pending)


def _compute_tile_links(ratio: tuple[int, int], tile: pa.RecordBatch) -> pa.RecordBatch:
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("row", "n_shingles", "copies")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    lengths = tile["columns"].value_lengths().to_numpy()
    columns = tile["columns"].flatten().dictionary_encode().indices.to_numpy()
    starts = lengths_to_offsets(lengths)
    blocks = [
        (
            columns[concat_ranges(starts[side], lengths[side])],
            lengths_to_offsets(lengths[side]),
        )
        for side in (left, right)
    ]

    numerator, denominator = ratio
    is_linked = count_overlaps(*blocks) * (numerator + denominator) >= numerator * (
        sizes[left, None] + sizes[right]
    )
    is_linked &= left[:, None] != right
    links = np.zeros(len(ids), np.int64)
    links[left], links[right] = is_linked @ copies[right], copies[left] @ is_linked

    id_order = np.argsort(ids)
    roots = np.argsort(id_order).astype(np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for dst, src, adjacency in (
            (left, right, is_linked),
            (right, left, is_linked.T),
        ):
            roots[dst] = np.minimum(
                roots[dst],
                np.where(adjacency, roots[src], len(ids)).min(axis=1, initial=len(ids)),
            )
        roots = roots[id_order[roots]]
    has_links = links > 0
    return pa.record_batch(
        {
            "row": ids[has_links],
            "root": ids[id_order[roots[has_links]]],
            "links": links[has_links],
        }
    )


def count_overlaps(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse binary matrices in CSR form (column indices, row offsets).

    High-frequency columns are multiplied as dense panels. The rest are accumulated with a sparse scatter-add.
    """
    (left_columns, left_offsets), (right_columns, right_offsets) = left, right
    left_rows = offsets_to_segment_ids(left_offsets)
    right_rows = offsets_to_segment_ids(right_offsets)
    product = np.zeros((len(left_offsets) - 1, len(right_offsets) - 1), np.int64)
    num_columns = max(left_columns.max(initial=0), right_columns.max(initial=0)) + 1
    right_counts = np.bincount(right_columns, minlength=num_columns)
    pair_counts = np.bincount(left_columns, minlength=num_columns) * right_counts
    is_dense = pair_counts * 512 > product.size

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    panel_width = PRODUCTS_AT_ONCE // max(*product.shape, 1)
    for start in range(0, is_dense.sum(), panel_width):
        panels = [
            np.zeros((num_rows, min(panel_width, is_dense.sum() - start)), np.float32)
            for num_rows in product.shape
        ]
        for panel, rows, columns in zip(
            panels, (left_rows, right_rows), (left_columns, right_columns)
        ):
            panel_columns = dense_idx[columns] - start
            in_panel = (panel_columns >= 0) & (panel_columns < panel_width)
            panel[rows[in_panel], panel_columns[in_panel]] = 1
        product += (panels[0] @ panels[1].T).astype(np.int64)

    if num_sparse_products := pair_counts[~is_dense].sum():
        rows_by_column = right_rows[np.argsort(right_columns)]
        column_starts = lengths_to_offsets(right_counts)
        for chunk in np.array_split(
            np.flatnonzero(~is_dense[left_columns]),
            -(-num_sparse_products // PRODUCTS_AT_ONCE),
        ):
            match_counts = right_counts[left_columns[chunk]]
            row_starts = np.repeat(left_rows[chunk], match_counts) * product.shape[1]
            np.add.at(
                product.ravel(),
                row_starts
                + rows_by_column[
                    concat_ranges(column_starts[left_columns[chunk]], match_counts)
                ],
                1,
            )
    return product


def _with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.filter("row != root").select("row", "root").distinct()
    )
    joined = lookup_join(df, components.withColumnRenamed("node", "row"), "row")
    return joined.withColumn("component_id", coalesce("component", "row")).drop(
        "component"
    )
