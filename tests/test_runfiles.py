"""Reading result files and progress logs from disk: headers that differ, an index column, a
file without account values, and row numbers of a file read in many splits."""

from __future__ import annotations

import os

from marketpanel.operators.runs import discover_equity_runs
from marketpanel.sources.runfiles import read_equity_files, read_progress_logs


def _write(root: str, rel: str, text: str) -> str:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_equity_files_line_up_by_name(spark, scratch_dir):
    _write(scratch_dir, "a/exp1/results/results.csv", ",date,account_value\n0,2024-01-01,100\n1,2024-01-02,110.5\n")
    _write(scratch_dir, "b/exp2/results.csv", "account_value,date\n50,2024-01-01 00:00:00\nnot-a-number,2024-04-31\n")
    _write(scratch_dir, "c/exp3/results/results.csv", "date,cash\n2024-01-01,5\n")
    _write(scratch_dir, "c/exp3/results/other.csv", "date,account_value\n2024-01-01,1\n")
    rows = read_equity_files(spark, scratch_dir)
    got = sorted((os.path.relpath(r["path"].removeprefix("file:"), scratch_dir), r["line"], r["date"], r["account_value"])
                 for r in rows.collect())
    assert got == [
        ("a/exp1/results/results.csv", 0, "2024-01-01", 100.0),
        ("a/exp1/results/results.csv", 1, "2024-01-02", 110.5),
        ("b/exp2/results.csv", 0, "2024-01-01 00:00:00", 50.0),
        ("b/exp2/results.csv", 1, "2024-04-31", None),
        ("c/exp3/results/results.csv", 0, "2024-01-01", None),
    ]
    chosen = {os.path.relpath(r["path"].removeprefix("file:"), scratch_dir): r["chosen"]
              for r in discover_equity_runs(rows).collect()}
    assert chosen == {"a/exp1/results/results.csv": True, "b/exp2/results.csv": False,
                      "c/exp3/results/results.csv": False}


def test_row_numbers_follow_the_file_across_splits(spark, scratch_dir):
    n = 3000
    _write(scratch_dir, "big/results.csv", "date,account_value\n" + "".join(f"2024-01-01,{i}\n" for i in range(n)))
    _write(scratch_dir, "small/results.csv", "date,account_value\n2024-01-01,7\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_equity_files(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line"], r["account_value"]) for r in rows if "/big/" in r["path"])
    assert big == [(i, float(i)) for i in range(n)]
    assert [(r["line"], r["account_value"]) for r in rows if "/small/" in r["path"]] == [(0, 7.0)]


def test_progress_logs_with_different_metrics(spark, scratch_dir):
    _write(scratch_dir, "exp/results/run1/progress.csv",
           "time/total_timesteps,time/fps,train/loss\n2048,100,0.5\n4096,110,\n")
    _write(scratch_dir, "exp/results/run2/progress.csv",
           "train/reward_mean,time/fps,time/total_timesteps\n1.5,90,2048\n")
    logs = read_progress_logs(spark, scratch_dir)
    got = {(r["path"].rsplit("/", 2)[-2], r["row"]): r for r in logs.collect()}
    assert set(got) == {("run1", 0), ("run1", 1), ("run2", 0)}
    assert got[("run1", 0)]["time_total_timesteps"] == 2048 and got[("run1", 0)]["train_loss"] == 0.5
    assert got[("run1", 1)]["train_loss"] is None and got[("run1", 1)]["train_reward_mean"] is None
    assert got[("run2", 0)]["train_reward_mean"] == 1.5 and got[("run2", 0)]["time_fps"] == 90.0
    assert got[("run2", 0)]["train_loss"] is None


def test_comparison_of_files_on_disk(spark, scratch_dir):
    from marketpanel.plans import runs

    _write(scratch_dir, "p/exp1/results/results.csv", "date,account_value\n" + "".join(
        f"2024-01-0{i + 1},{v}\n" for i, v in enumerate([100, 120, 90, 110])))
    (row,) = runs.compare_result_files(spark, scratch_dir).collect()
    assert (row["label"], row["max_drawdown"], row["points"]) == ("exp1", -25.0, 4)
    assert abs(row["final_return"] - 10.0) < 1e-9
    sharpe = runs.report_result_files(spark, scratch_dir).first()["sharpe"]
    assert abs(sharpe - 3.420151) < 1e-6
