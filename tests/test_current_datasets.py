"""The streamed datasets end the same, whatever the order of arrival, batches and stops."""

import itertools

from pubsheets.streaming import feeds
from test_history import LANDED, day, ingredients, line, path

FILES = [("s", 1, ingredients(["a", 1], ["a", 1])), ("s", 2, ingredients(["b", 1])), ("s", 3, b"broken"), ("t", 1, ingredients(["c", 1])),
         ("t", 2, ingredients()), ("u", 5, b"broken"), ("v", 1, ingredients(["d", None]))]
CURRENT = sorted([("active_ingredients", "s", path("s", 2), 6, line("b", "1")), ("active_ingredients", "v", path("v", 1), 6, line("d", None))])


def test_same_table_in_any_order_with_restarts(spark, tmp_dir):
    for k, order in enumerate(itertools.islice(itertools.permutations(FILES), 100, 5040, 1700)):
        folder = f"{tmp_dir}/{k}"
        for i in range(0, len(order), 3):
            rows = [(path(s, n), s, "v", day(n), len(c), c) for s, n, c in order[i : i + 3]]
            spark.createDataFrame(rows, LANDED).coalesce(1).write.mode("append").parquet(f"{folder}/landed_workbooks.parquet")
            # Every run stops after one batch and the next one goes on from the checkpoint.
            files = feeds.stream_table(spark, folder, "landed_workbooks", max_files=1)
            got = feeds.run_current_datasets(spark, files, f"{folder}/table", f"{folder}/ckpt", trigger_once=True)
        assert sorted(map(tuple, got.collect())) == CURRENT
