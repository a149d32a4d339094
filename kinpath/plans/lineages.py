"""Queries that build the lineages of the current hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.lineages import merge_deliveries, rebuild_lineages
from kinpath.jobs.relations import publish_relations
from kinpath.operators import edges
from kinpath.operators.lineage import build_lineages, with_status
from kinpath.operators.tiers import Tier, build_tier_lineages
from kinpath.sources.catalog import CUSTOMER, EDGE_LOG, NATION, ORDERS, REGION
from kinpath.sources.edge_log import (
    get_accepted_updates,
    load_updates,
    get_latest_batch_no,
)
from kinpath.storage.scratch import new_scratch_path


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store every node's lineage from the full edge log."""
    return rebuild_lineages(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "rebuild")
    )


def lineage_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineages changed by merging the latest batch into the stored earlier batches."""
    log_path = EDGE_LOG.path_in(data_dir)
    output_path = new_scratch_path(spark, "store")
    latest_batch_no = get_latest_batch_no(EDGE_LOG.read(spark, log_path))
    merge_deliveries(spark, log_path, output_path, through=latest_batch_no - 1)
    return merge_deliveries(spark, log_path, output_path, through=latest_batch_no)


def lineage_skip_null_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineages ignoring null-parent updates, for sources where null means unknown."""
    return build_lineages(
        get_accepted_updates(EDGE_LOG.load(spark, data_dir), null_parent="ignore")
    )


def lineage_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineages that need no ancestor: roots, self-parents and missing parents."""
    return edges.get_lineage_seeds(
        edges.get_current_nodes(load_updates(spark, data_dir))
    )


def _load_declared_seeds(spark: SparkSession, data_dir: str, origin: str) -> DataFrame:
    declared_nodes = edges.get_current_edges(
        load_updates(spark, data_dir)
    ).withColumnRenamed("child_id", "id")
    return (
        edges.get_lineage_seeds(declared_nodes)
        .where(f"origin = '{origin}'")
        .drop("origin")
    )


def root_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes currently directly under the root, each with an empty lineage."""
    return _load_declared_seeds(spark, data_dir, "root")


def self_parent_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that are currently their own parent, each with the undefined lineage."""
    return _load_declared_seeds(spark, data_dir, "self_parent")


def relation_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five hierarchy relations and return a per-node summary of their contents."""
    return publish_relations(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "relations")
    )


def geo_order_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the path of every region, nation, customer and order from their foreign keys."""
    tiers = [
        Tier(REGION.load(spark, data_dir), "r", "r_regionkey"),
        Tier(NATION.load(spark, data_dir), "n", "n_nationkey", "n_regionkey"),
        Tier(CUSTOMER.load(spark, data_dir), "c", "c_custkey", "c_nationkey"),
        Tier(ORDERS.load(spark, data_dir), "o", "o_orderkey", "o_custkey"),
    ]
    return with_status(build_tier_lineages(tiers)).selectExpr(
        "id",
        "array_join(lineage, '/') AS path",
        "bigint(size(lineage)) AS depth",
        "status",
    )
