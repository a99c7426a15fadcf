"""Add exact distances to neighbor lists that were ranked without the full candidate vectors."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from nearwise.kernels.arrays import to_contiguous_array, to_matrix, to_numpy
from nearwise.kernels.metrics import SQUARED_L2
from nearwise.operators.cells import cell_frame, cell_totals
from nearwise.operators.index import IvfIndex
from nearwise.operators.joins import lookup_join, score_pairs
from nearwise.operators.neighbors import flatten_neighbors
from nearwise.operators.vectors import StagedTable
from nearwise.storage.scratch import checkpoint

PROBES_PER_BATCH = 1024


def rescore(
    neighbors_df: DataFrame, index: IvfIndex, candidates: StagedTable
) -> DataFrame:
    """Flatten an index's search results and add each hit's exact ``distance`` to ``query_vector``.

    ``neighbors_df`` contains a query id, ``query_vector`` and hits that include their ``cell``.
    ``candidates`` has one vector per id. If it is too large to broadcast, each query vector is
    shuffled once per cell it has hits in, rather than once per hit. Large or hot cells are split
    into tiles.
    """
    query_col = neighbors_df.columns[0]
    candidate_col = candidates.frame.columns[0]
    dim = candidates.dim
    hits_df = flatten_neighbors(neighbors_df)
    if candidates.fits_broadcast():
        return score_pairs(
            lookup_join(hits_df, candidates, "inner", []),
            right="vector",
            dim=dim or None,
        )

    neighbors_df = checkpoint(neighbors_df)
    limits = index.limits
    hits_per_cell = cell_totals(
        flatten_neighbors(neighbors_df), index.centres, F.count("*")
    )
    num_bands = 1 + hits_per_cell // limits.task_rows
    num_blocks = 1 + index.cell_sizes // limits.tile_candidates
    grid_df = F.broadcast(
        cell_frame(
            neighbors_df.sparkSession, index.centres, bands=num_bands, blocks=num_blocks
        )
    )
    ranked_hits = F.transform(
        "neighbors", lambda hit, position: hit.withField("ranking", position)
    )
    probes_df = neighbors_df.withColumn("neighbors", ranked_hits)
    probes_df = probes_df.withColumn(
        "cell", F.explode(F.array_distinct("neighbors.cell"))
    )
    probes_df = probes_df.withColumn(
        "neighbors", F.expr("filter(neighbors, hit -> hit.cell = cell)")
    )
    members_df = candidates.frame.join(
        index.lists.select(candidate_col, "cell"), candidate_col
    )
    schema = (
        hits_df.drop("query_vector")
        .withColumn("distance", F.lit(0.0))
        .schema.toNullable()
    )

    def group_by_tile(
        df: DataFrame, id_col: str, salted_axis: str, replicated_axis: str
    ) -> GroupedData:
        tile_cols = {
            salted_axis: F.pmod(F.xxhash64(id_col), f"{salted_axis}s"),
            replicated_axis: F.explode(F.expr(f"sequence(0L, {replicated_axis}s - 1)")),
        }
        tiled_df = (
            df.join(grid_df, "cell").withColumns(tile_cols).drop("bands", "blocks")
        )
        return tiled_df.groupBy("cell", "band", "block")

    def score_tile(probes: pa.Table, members: pa.Table) -> pa.Table:
        ids = to_contiguous_array(members[candidate_col])
        vectors = to_matrix(members["vector"], dim)
        scored = []
        for batch in probes.to_batches(PROBES_PER_BATCH):
            hits = pa.Table.from_struct_array(batch["neighbors"].flatten())
            positions = pc.index_in(hits[candidate_col], ids)
            query_indices = pc.list_parent_indices(batch["neighbors"]).filter(
                positions.is_valid()
            )
            points = SQUARED_L2.place(to_matrix(batch["query_vector"], dim))[
                to_numpy(query_indices)
            ]
            distances = SQUARED_L2.exact(
                points, vectors[to_numpy(positions.drop_null())]
            )
            hits = hits.filter(positions.is_valid()).append_column(
                query_col, batch[query_col].take(query_indices)
            )
            scored.append(
                hits.append_column("distance", [distances]).select(schema.names)
            )
        return pa.concat_tables(scored) if scored else pa.table({})

    query_tiles = group_by_tile(probes_df, query_col, "band", "block")
    return query_tiles.cogroup(
        group_by_tile(members_df, candidate_col, "block", "band")
    ).applyInArrow(score_tile, schema)
