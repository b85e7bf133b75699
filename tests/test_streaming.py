from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from demandcast.lineage import get_checkpoint_folder
from demandcast.operators.csv_records import select_accepted, select_rejected
from demandcast.plans import stored
from demandcast.session import create_local_df
from demandcast.sources.folder import Folder
from demandcast.streaming.aggregates import track_activity
from demandcast.streaming.ingest import load_files
from tests.support import collect_sorted, make_sale, create_sales_df


def test_town_activity_is_idempotent_on_batch_replay(spark, folder):
    depots_df = create_local_df(
        spark, [(1, 10), (2, 10), (3, 20)], "depot_id bigint, town_id int"
    )
    batches = [
        [make_sale(3, 1.0), make_sale(3, 1.0, depot_id=3)],
        [make_sale(4, None, depot_id=2), make_sale(4, 1.0, depot_id=99)],
    ]
    job = track_activity(create_sales_df(spark, []), folder, depots_df)
    for batch_id in (0, 1, 1):
        job.process(create_sales_df(spark, batches[batch_id]), batch_id)
    assert collect_sorted(job.result()) == [(1, 10, 2), (2, 10, 2), (3, 20, 1)]


def test_new_csv_files_are_ingested_exactly_once(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = load_files(Folder(spark, str(input_dir)), folder)
    # The "cut" line is deliberately malformed and should be rejected.
    (input_dir / "a.csv").write_text(
        "week,depot_id,channel_id,route_id,client_id,product_id,demand\n3,1,1,1,1,1,2\ncut\n"
    )
    job.catch_up()
    (input_dir / "b.csv").write_text(
        "demand,week,depot_id,channel_id,route_id,client_id,product_id\n\n7,4,1,1,1,1,1\n"
    )
    job.catch_up()
    assert collect_sorted(
        select_accepted(job.result()), "line_no", "week", "demand"
    ) == [(2, 3, 2.0), (3, 4, 7.0)]
    assert collect_sorted(
        select_rejected(job.result()), "line_no", "reason", "line"
    ) == [(3, "bad_shape", "cut")]
