"""Classifier, benchmark passages, licences and mixing on small, odd rows."""

import numpy as np

from vigistar.llm.decontamination import decontaminate, find_items
from vigistar.llm.licenses import find_licenses, notice_templates
from vigistar.llm.mixing import mix
from vigistar.llm.toxicity import ToxicityModel, score_toxicity


def test_group_names_alone_are_not_toxic():
    # Made-up sentences: insults mention one group, neutral texts another.
    texts = ["awful muslim garbage people", "nice christian people here"] * 40
    toxic = np.array([1.0, 0.0] * 40)
    fair, plain = (ToxicityModel.fit(texts, toxic, swap_penalty=p) for p in (10.0, 0.0))
    gap = [abs(np.subtract(*m.scores(["a muslim came", "a christian came"]))) for m in (fair, plain)]
    assert gap[0] < 0.05 < gap[1]
    assert fair.scores(["awful garbage"])[0] > 0.5 > fair.scores(["nice here"])[0]


def test_toxicity_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (99, 0)], "doc_id long, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.toxicity <= 1 for r in rows)


def test_benchmark_passages_are_cut(spark, docs):
    items = spark.createDataFrame([(1, " ".join(f"Word{k}" for k in range(5, 20))), (2, "über"), (3, None), (4, "")],
                                  "item_id int, text string")
    found = {r.doc_id: (r.spans, r["items"]) for r in find_items(docs, items).collect()}
    assert found[1] == ([5, 20], ["1"]) and found[8] == ([1, 2], ["2"]) and found[3] == ([], [])
    kept = {r.doc_id: r.text for r in decontaminate(docs, items).collect()}
    assert "word5 " not in kept[1] and "word20" in kept[1] and kept[10] == "short"


def test_licences_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", "nothing"),
        ("a/d/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), ("a/d/e/y.py", None),
        ("a/d/z.py", "first\nLicensed under CC BY-NC 4.0.\nlast"), ("top.py", ""), (None, "text")],
        "path string, text string")
    found = {r.path: (r.license, r.license_path) for r in find_licenses(files).collect()}
    assert found["a/b/c/x.py"] == ("MIT", "a/LICENSE") and found["a/d/e/y.py"] == ("Apache-2.0", "a/d/LICENSE.txt")
    assert found["a/d/z.py"] == ("CC-BY-NC-4.0", "a/d/z.py") and found["top.py"] == found[None] == (None, None)


def test_licences_are_known_by_headers_texts_and_tags(spark):
    texts = dict(notice_templates()[-40:])
    gpl = ("/*\n * Tool is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General "
           "Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n"
           " * (at your option) any later version.\n */\nint main() {}")
    expected = {"tag.c": ("// SPDX-License-Identifier: MIT\ncode", "MIT"),
                "both.c": ("/* SPDX-License-Identifier: GPL-2.0-only OR MIT */", "GPL-2.0-only OR MIT"),
                "gpl.c": (gpl, "GPL-2.0-or-later"),
                "gpl3.c": (gpl.replace("version 2", "version 3"), "GPL-3.0-or-later"),
                "only.c": ("// Tool is free software; you can redistribute it and/or modify\n// it under the terms of the "
                           "GNU General Public License version 2 as\n// published by the Free Software Foundation.\nint x;",
                           "GPL-2.0-only"),
                "wrapped.c": ("# Released under the\n# MIT License. More words about something else", "MIT"),
                "any.c": ("Released under the GNU General Public License.", "GPL-1.0-or-later"),
                "none.c": ("permission to enter is distributed", None), "sub/x.c": ("code", "GPL-1.0"),
                "sub/COPYING": (texts["GPL-1.0"], "GPL-1.0")}
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "CC0-1.0", "Apache-2.0", "ISC"):
        commented = "".join(f"# {line}\n" for line in texts[name].split("\n"))
        expected[f"{name}.py"] = (f"# Copyright (c) Somebody\n{commented}import os\n" + "x = 1\n" * 50, name)
        expected[f"{name}/LICENSE"] = (f"Copyright (c) Somebody\n{texts[name]}", name)
    rows = find_licenses(spark.createDataFrame([(p, t) for p, (t, _) in expected.items()], "path string, text string"))
    assert {r.path: r.license for r in rows.collect()} == {p: name for p, (_, name) in expected.items()}


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 17), ["a", "b", None][i % 3]) for i in range(900)],
                                 "doc_id long, text string, source string")
    rows = mix(docs).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 17
        assert all(r.taken <= 3 * r.size for r in own)
