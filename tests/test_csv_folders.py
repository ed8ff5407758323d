"""Test recursive file lookup and partition discovery in the loaders."""

import pytest

from sessionflow.sources import raw_inputs
from sessionflow.sources.csv_files import read_csv_by_name
from tests.support.compare import assert_same_rows

NOON = "2025-03-01 12:00:00"


def write_tree(base_dir, contents_by_path):
    for path, content in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content.encode())
    return str(base_dir)


def test_reads_user_id_from_partition_directories(spark, tmp_path):
    contents_by_path = {
        "user_id=7/a.csv": f'ts,url,title\n{NOON},u1,"two\nlines"\n{NOON},u2,x\n',
        "user_id=8/a.csv": f'ts,url,title\n{NOON},u3,"a\n1,2,3\nb"\n',
        "user_id=9/a.csv": f"url,ts\ru4,{NOON}\r",
    }
    visits = raw_inputs.load_visits(spark, write_tree(tmp_path, contents_by_path))
    assert_same_rows(
        visits.select("user_id", "url", "title"),
        [
            (7, "u1", "two\nlines"),
            (7, "u2", "x"),
            (8, "u3", "a\n1,2,3\nb"),
            (9, "u4", None),
        ],
    )


def test_reads_ram_log_recursively(spark, tmp_path):
    paths = [
        "today.csv",
        "2025/02.csv",
        "2025/01/31.csv",
        "_temporary/0.csv",
        ".trash/0.csv",
    ]
    header = "sample_id,ts,total_mb,used_mb,available_mb,usage_percent"
    contents_by_path = {
        path: f"{header}\n{n},{NOON},8,4,4,50\n" for n, path in enumerate(paths)
    }
    samples = raw_inputs.read_ram_log(spark, write_tree(tmp_path, contents_by_path))
    assert_same_rows(samples.select("sample_id"), [(0,), (1,), (2,)])


def test_partition_values_round_trip(spark, tmp_path):
    rows = [
        (str(n), tag) for n, tag in enumerate(["a b+c", "100%", "%41", "a/b=c:d", None])
    ]
    df = spark.createDataFrame(rows, "n string, tag string").coalesce(1)
    df.write.partitionBy("tag").csv(f"{tmp_path}/rows", header=True)
    assert_same_rows(read_csv_by_name(spark, f"{tmp_path}/rows", ["n", "tag"]), rows)


def test_prefers_file_columns_and_ignores_partitions_above_base_path(spark, tmp_path):
    contents_by_path = {
        "tag=folder/a.csv": "n,Tag\n1,own\n",
        "tag=b/a.csv": "n,m\n2,x\n",
        "a.csv": "n,m\n3,x",
    }
    base_dir = write_tree(tmp_path / "run=1" / "tag=above", contents_by_path)
    actual_df = read_csv_by_name(spark, base_dir)
    assert sorted(name.lower() for name in actual_df.columns) == ["m", "n", "tag"]
    assert_same_rows(
        actual_df.select("n", "tag"), [("1", "own"), ("2", "b"), ("3", None)]
    )
    with pytest.raises(ValueError, match="above/a.csv lacks required columns: tag"):
        read_csv_by_name(spark, base_dir, ["tag"])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_non_csv_formats_do_not_silently_skip_files(spark, tmp_path, file_format):
    unpartitioned_dir, partitioned_dir = (
        f"{tmp_path}/{name}.{file_format}" for name in ("plain", "by_user")
    )
    for n, directory in enumerate(
        [
            unpartitioned_dir,
            f"{unpartitioned_dir}/2025/01",
            f"{partitioned_dir}/user_id=7",
        ]
    ):
        spark.range(n, n + 1, numPartitions=1).write.save(directory, file_format)
    assert_same_rows(raw_inputs.read_table(spark, unpartitioned_dir), [(0,), (1,)])
    assert_same_rows(
        raw_inputs.read_table(spark, partitioned_dir, ["user_id"]), [(2, 7)]
    )
    spark.range(1, numPartitions=1).write.save(partitioned_dir, file_format, "append")
    with pytest.raises(ValueError, match="outside the partition folders"):
        raw_inputs.read_table(spark, partitioned_dir)
