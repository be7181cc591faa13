"""Group tickets into experiments and resolve serial numbers to physical devices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stressledger.functions.sql import aliased_exprs
from stressledger.operators.graph import find_chain_roots, connected_components
from stressledger.operators.joins import lookup, with_group_aggregates
from stressledger.operators.runs import filter_accepted_tickets
from stressledger.schemas import POINTER_KEYS
from stressledger.sources.scratch import materialize


def linked_ticket_groups(tickets: DataFrame) -> DataFrame:
    """Group tickets that share a device, directly or transitively, into experiments.

    Each ticket is linked only to the first ticket of each of its devices. This yields the same
    connected components as linking a device's tickets pairwise, with a linear number of edges.
    """
    ticket_devices = (
        filter_accepted_tickets(tickets)
        .select("src_file", "run_date", "device_id")
        .distinct()
    )
    edges = materialize(
        with_group_aggregates(
            ticket_devices, ["device_id"], first_ticket="min(src_file)"
        )
        .groupBy("src_file", "run_date", "first_ticket")
        .agg(*aliased_exprs(n_new="count_if(src_file = first_ticket)"))
    )
    components = connected_components(edges.select("src_file", "first_ticket"))
    per_ticket = edges.groupBy("src_file", "run_date").agg(
        *aliased_exprs(n_new="sum(n_new)")
    )
    with_component = lookup(
        per_ticket, components.toDF("src_file", "component"), ["src_file"], "left"
    )
    experiment_aggs = {
        "n_tickets": "count(*)",
        "n_devices": "sum(n_new)",
        "first_date": "min(run_date)",
        "last_date": "max(run_date)",
    }
    with_experiment = with_component.withColumn(
        "experiment", coalesce("component", "src_file")
    )
    with_stats = with_group_aggregates(
        with_experiment, ["experiment"], **experiment_aggs
    )
    return with_stats.select("src_file", "experiment", *experiment_aggs)


def relabelled_device_chains(timeline: DataFrame) -> DataFrame:
    """Trace relabelled devices back to their original serial and sum their stress hours.

    A device is the successor of another if its baseline is the other's last measurement, no third
    device starts or ends at that measurement, and all its runs are later.
    """
    devices = materialize(
        timeline.groupBy("device_id").agg(
            *aliased_exprs(
                start="min_by(struct(result_file, seq), run_no)",
                finish="max_by(struct(result_file, seq), run_no)",
                first_date="min(run_date)",
                last_date="max(run_date)",
                own_hours="coalesce(sum(timer_h), 0)",
            )
        )
    )
    endpoints = devices.selectExpr(
        "struct(device_id, first_date, last_date, own_hours) AS device",
        "stack(2, start, true, finish, false) AS (pointer, starts)",
    )
    endpoint_aggs = aliased_exprs(
        n_ends="count(*)",
        earlier="max(device) FILTER (WHERE NOT starts)",
        later="max(device) FILTER (WHERE starts)",
    )
    edge_cols = aliased_exprs(
        node="later.device_id", parent="earlier.device_id", weight="earlier.own_hours"
    )
    edges = (
        endpoints.select("device", "starts", "pointer.*")
        .dropna(subset=POINTER_KEYS)
        .groupBy(*POINTER_KEYS)
        .agg(*endpoint_aggs)
        .where("n_ends = 2 AND earlier.last_date < later.first_date")
        .select(*edge_cols)
    )
    chains = find_chain_roots(edges).withColumnRenamed("node", "device_id")
    return lookup(devices, chains, ["device_id"], "left").selectExpr(
        "device_id",
        "parent AS previous_device",
        "coalesce(origin, device_id) AS origin_device",
        "coalesce(n_links, 0) AS n_links",
        "own_hours",
        "own_hours + coalesce(weight, 0) AS total_hours",
    )
