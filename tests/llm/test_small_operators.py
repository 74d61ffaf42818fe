"""Licence notices, shard placement and nearest neighbours on small tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.licenses import NOTICES, scan_licenses
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.sharding import lookup_table, place_on_shards, write_shards


def test_license_notices(spark):
    wrapped = NOTICES[2][1].replace(" and ", "\nand ")
    rows = [
        (1, "Some prose.\nReleased under the  MIT licence... no: Released under the MIT License!"),
        (2, "First line.\nLicensed under the Apache License, Version 2.0.\nMore."),
        (3, f"A project\n\n{wrapped}\n\nThe end."),
        (4, "This license of mine is under the table."), (5, None), (6, ""), (7, "word " * 5000),
        (8, "Licensed under CC BY 4.0.\nreleased under the mit license"),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, licenses int")
    got = {r["doc_id"]: (r["n_licenses"], r["licenses"], r["best_license"]) for r in scan_licenses(df).collect()}
    none = (0, "", None)
    assert got == {1: (1, "MIT", "MIT"), 2: (1, "Apache-2.0", "Apache-2.0"), 3: (1, "MIT", "MIT"), 4: none, 5: none, 6: none,
                   7: none, 8: (2, "CC-BY-4.0,MIT", "CC-BY-4.0")}
    assert scan_licenses(df.limit(0)).count() == 0


def test_notices_within_other_text_and_close_relatives(spark):
    header = ("/* {0}. This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
              " General Public License as published by the Free Software Foundation; either version {1} of the License,"
              " or (at your option) any later version. See the GNU General Public License for more details. */")
    bsd = ("Copyright 2020 X. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n\n* Redistributions of source"
           " code must retain the above copyright notice, this\nlist of conditions and the following disclaimer.\n\n"
           "* Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions and the"
           " following disclaimer in the documentation\nand/or other materials provided with the distribution.\n\n")
    third = ("* Neither the name of X nor the names of its\ncontributors may be used to endorse or promote products"
             " derived from\nthis software without specific prior written permission.\n\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" and more."
    cases = [
        ("Copyright 2020 X. Released under the MIT License. All rights reserved.", "MIT"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
         " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        (header.format("X", 2), "GPL-2.0"), (header.format("X", 3), "GPL-3.0"),
        (header.format("X", 2) + " word" * 50 + header.format("Y", 3), "GPL-2.0,GPL-3.0"),
        (bsd + end, "BSD-2-Clause"), (bsd + third + end, "BSD-3-Clause"),
        ("Text that is licensed under the GNU General Public License, version 2, as a whole.", "GPL-2.0"),
        ("Pictures: licensed under CC BY-NC-SA 3.0, code: released under the MIT license.", "CC-BY-NC-SA-3.0,MIT"),
        ("Released under the moon, the license of the public was general.", ""),
        ("This program is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This project is licensed under the Apache License.", ""),
        ("# SPDX-License-Identifier: MIT\nimport os", "MIT"), ("// SPDX-License-Identifier: CC-BY-SA-4.0", "CC-BY-SA-4.0"),
        ("Creative Commons Attribution 4.0 International Public License\n\nBy exercising the Licensed Rights (defined"
         " below), You accept and agree to be bound by the terms and conditions", "CC-BY-4.0"),
        ("Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS AGREEMENT", "EPL-2.0"),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(df).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    full, fewer = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    counts = np.bincount(full)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(full, fewer) if a != 9)
    assert moved < 0.15 * 1009
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            lookup_table(wrong, 1009)
    with pytest.raises(ValueError):
        lookup_table(names, 1000)


def test_rows_are_placed_once(spark, scratch):
    df = spark.range(20_000).select(F.when(F.col("id") > 9, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    names = ["north", "south", "west"]
    placed = place_on_shards(df, [F.col("doc_id")], names)
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert sum(counts.values()) == 20_000 and set(counts) == set(names)
    assert max(counts.values()) - min(counts.values()) < 700
    write_shards(placed, scratch, files_per_shard=2)
    assert spark.read.parquet(scratch).count() == 20_000


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5050, [0.0] * 24, "x"), (5100, [float("nan")] * 24, "x"), (None, rows[3][1], "x"),
           (5150, [1.0, 2.0], "x"), (5200, [None] * 24, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    wide = vectors.astype(np.float64)
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    assert set(got) == set(range(0, 3000, 50))
    for q, found in got.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine.round(12)))[:5]
        hits += len({v for v, _ in found} & set(best.tolist()))
        assert all(abs(s - cosine[v]) < 1e-12 for v, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0])) and len(found) == 5
    assert [v for v, _ in got[100]] == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 5 * len(got)


def test_copies_of_one_vector_take_no_share_of_the_search(spark):
    vectors = np.random.default_rng(1).normal(size=(500, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = []
    for copies in ([], [(i, rows[7][1]) for i in range(500, 3000)]):
        df = spark.createDataFrame(rows + copies, "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_neighbours(df, F.col("vec_id").between(10, 200), search_share=0.15).collect():
            got.setdefault(r["query_id"], set()).add(r["vec_id"])
        found.append(got)
    alone, crowded = found
    others = [q for q in alone if 7 not in alone[q]]
    assert len(others) > 150 and all(crowded[q] == alone[q] for q in others)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (50, [0.0, 2.0])], "vec_id long, embedding array<double>")
    for share in ({"search_share": 1.0}, {}):
        got = nearest_neighbours(df, F.col("vec_id") % 50 == 0, **share).collect()
        assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [
            (0, 1, 1), (0, 2, 50), (50, 1, 1), (50, 2, 0)]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0
