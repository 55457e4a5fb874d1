"""Large arrays read split by split give the same rows as whole files.  All documents are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from timelake.sources.large_arrays import read_elements

DOCUMENTS = [{"eventId": f"e{i}", "channel": '}{"\\' * (i % 4) + "é", "event": {"diagnosis": [{}, {"book": "]"}], "severity": {"id": i}}}
             for i in range(40)]
FIRST = json.dumps(DOCUMENTS[0])
FILES = {
    "pretty": json.dumps(DOCUMENTS, indent=2), "line": json.dumps(DOCUMENTS), "object": json.dumps(DOCUMENTS[3]) + "\n",
    "json_lines": "\n".join(map(json.dumps, DOCUMENTS)), "two_arrays": json.dumps(DOCUMENTS[:5]) + "\n" + json.dumps(DOCUMENTS[5:]),
    "trailing": json.dumps(DOCUMENTS) + " ] x}",
    # Deliberately broken files.
    "open": json.dumps(DOCUMENTS)[:-1], "cut": json.dumps(DOCUMENTS)[:300], "cut_object": FIRST[:-1], "inner_cut": FIRST[:-2],
    "scalar": f"[{FIRST}, 3, {FIRST}]", "scalar_last": f"[{FIRST}, 3]", "no_comma": f"[{FIRST} {FIRST}]", "text": "plain text " * 20,
}


@pytest.fixture
def tree(spark):
    root = tempfile.mkdtemp(prefix="timelake-arrays-")
    for name, body in FILES.items():
        with open(os.path.join(root, f"{name}.json"), "w") as handle:
            handle.write(body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield root
    spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
    spark.conf.set("spark.sql.files.openCostInBytes", old[1])


def test_one_file_is_read_by_several_tasks(spark, tree):
    pieces = spark.read.options(recursiveFileLookup=True, lineSep="}").text(f"{tree}/pretty.json")
    assert pieces.rdd.getNumPartitions() > 4
    assert read_elements(spark, f"{tree}/pretty.json", larger_than=0).count() == 40
    assert read_elements(spark, tree, larger_than=10**9).count() == 0
