"""Order of votes that arrive as several CSV files."""

from __future__ import annotations

import os
from paperfeed.sources.logs import read_ratings


def test_rows_of_several_files_are_numbered_by_file_name(spark, scratch_dir):
    sizes = {"part-0.csv": 2, "part-1.csv": 500, "part-2.csv": 3}
    expected = []
    for name, size in sizes.items():
        papers = [f"{name[5]}.{i}" for i in range(size)]
        expected += papers
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write("arxiv_id,user_id,rating,time\n" + "".join(f"{p},1,1,2024-01-01 00:00:00\n" for p in papers))
    rows = read_ratings(spark, scratch_dir, "csv").orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(505)) and [r.arxiv_id for r in rows] == expected
