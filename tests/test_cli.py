from __future__ import annotations

import pytest

from demandcast.cli import find_jobs, main
from demandcast.plans.baseline import baseline_forecast_from_csv
from demandcast.plans.project import Project
from tests.support import read_export, collect_sorted

# Synthetic CSV files with non-standard names for two columns. The "broken" line should be quarantined.
FILES = {
    "history": "wk,depot_id,channel_id,route_id,client_id,sku,demand\n3,1,1,1,1,1,2\nbroken\n4,1,1,1,1,1,5\n",
    "requests": "id,wk,depot_id,channel_id,route_id,client_id,sku\n8,10,1,1,1,1,1\n7,10,2,1,1,1,1\n",
    "products": 'product_name,sku\n"Roll, plain 2p 50g AAA 1",1\n',
    "depots": "depot_id,town,province\n1,20 North,Upper\n",
}


def import_command(tmp_path, files):
    args = [
        "import",
        str(tmp_path / "data"),
        "--header",
        "week=wk",
        "--header",
        "product_id=sku",
    ]
    for dataset, text in files.items():
        (tmp_path / f"{dataset}.csv").write_text(text)
        args += [f"--{dataset}", str(tmp_path / f"{dataset}.csv")]
    return args


@pytest.mark.usefixtures("spark")
def test_import_rejects_duplicate_depot_id_before_writing(tmp_path):
    with pytest.raises(ValueError, match=r"repeated depot_id: \[1\]"):
        main(
            import_command(
                tmp_path, {**FILES, "depots": FILES["depots"] + "1,30 South,Lower\n"}
            )
        )
    assert not (tmp_path / "data").exists()


def test_csv_import_and_forecast_end_to_end(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    import_args = import_command(tmp_path, FILES)
    main(import_args)
    main(["run", "baseline_forecast", data_dir, "--save", str(tmp_path / "result")])

    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        (7, 0, "default"),
        (8, 4, "five_keys"),
    ]
    assert collect_sorted(Project(spark, data_dir).table("product_catalog")) == [
        (1, "Roll, plain 2p 50g AAA 1")
    ]
    with pytest.raises(FileExistsError):
        main(import_args)


def test_baseline_forecast_uses_explicit_input_and_output_paths(spark, tmp_path):
    for dataset in ("history", "requests"):
        (tmp_path / f"{dataset}.csv").write_text(
            FILES[dataset].replace("wk", "week").replace("sku", "product_id")
        )
    history_path = str(tmp_path / "history.csv")
    requests_path = str(tmp_path / "requests.csv")
    baseline_forecast_from_csv(
        spark, str(tmp_path), history_path, requests_path, output=str(tmp_path)
    )
    assert read_export(str(tmp_path / "forecast")) == [
        {"id": "7", "demand": "0"},
        {"id": "8", "demand": "4"},
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "history_files/quarantine")), "line"
    ) == [("broken",)]
    assert (tmp_path / "history.csv").exists()
