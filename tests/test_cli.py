"""Tests for the CLI, including end-to-end runs where each job reads the previous job's output."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests import odd_rows
from tests.odd_rows import (
    START,
    collect_ordered_column,
    make_kline,
    minute_range,
    random_walk,
)
from wickline.cli import JOBS, main


def run_cli(command: str, base_dir: Path) -> None:
    main([arg.replace("@", str(base_dir)) for arg in command.split()])


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_end_to_end_from_raw_pages_to_trained_network(spark, tmp_path):
    klines = [
        [make_kline(bar[1])[0], *bar[2:7]]
        for bar in random_walk("AAA", minute_range(300), 20)
    ]
    odd_rows.write_rows(
        tmp_path / "pages" / "1.parquet",
        "kline_pages",
        [(1, "AAA", START, json.dumps(klines))],
    )
    for command in [
        "download --pages @/pages --output @/daily --symbol AAA --start 2024-03-01 --end 2024-04-01",
        "load --folder @/daily/bars --output @/loaded --keep-untraded",
        "export --bars @/loaded/bars --output @/export --features rsi,fso --horizon 5 --ratio 0.5",
        "train --data @/export/sets --model @/model --width 2 --hidden 4,3 --epochs 2",
        "stream-klines --landing @/pages --output @/stream",
    ]:
        run_cli(command, tmp_path)
    assert json.loads((tmp_path / "model" / "model.json").read_text())[
        "layer_sizes"
    ] == [2, 4, 3, 1]
    assert spark.read.parquet(str(tmp_path / "loaded" / "bars")).count() == 300
    assert spark.read.parquet(str(tmp_path / "stream" / "bars" / "data")).count() == 300


def test_predictions_on_raw_bars_match_suite_training_predictions(spark, tmp_path):
    odd_rows.write_rows(
        tmp_path / "bars", "minute_bars", random_walk("AAA", minute_range(100), 20)
    )
    odd_rows.write_rows(
        tmp_path / "specs",
        "experiment_specs",
        [("net", "network", 1, ["rsi", "fso"], [3], 1)],
    )
    run_cli("suite --bars @/bars --specs @/specs --output @/suite", tmp_path)
    run_cli(
        "predict --bars @/bars --experiment net --specs @/specs --units @/suite/units --output @/live",
        tmp_path,
    )
    training_predictions, serving_predictions = (
        collect_ordered_column(
            spark.read.parquet(f"{tmp_path}/{folder}/predictions"), "prediction"
        )
        for folder in ("suite/experiment-net", "live")
    )
    assert (
        len(training_predictions) > 50
        and serving_predictions[:-1] == training_predictions
    )


def test_tree_settings_are_applied_and_validated(spark, odd_tables, tmp_path, capsys):
    settings = "least_trees=2,most_trees=2,depth=1,rate=0.5"
    run_cli(
        f"boost --matrix {odd_tables}/labeled_rows.parquet --model @ --trees {settings}",
        tmp_path,
    )
    trees = json.loads((tmp_path / "trees.json").read_text())["trees"]
    assert len(trees) == 2 and all(
        isinstance(leaf, float) for tree in trees for leaf in tree[2:]
    )
    with pytest.raises(SystemExit):
        run_cli("boost --matrix @ --model @ --trees height=3", tmp_path)
    assert "unknown tree settings: height" in capsys.readouterr().err
