"""Licence scan: notices by hand-checked likeness, and inheritance along paths."""

import math
import random
import re
import textwrap

from churnwise.llm import licences


def test_own_and_inherited_licences(spark):
    # Files made up for the test.
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code\nlicensed under the apache license, version 2.0\n"),
             ("a/b/y.py", "code"), ("a/b/c/LICENSE.txt", "intro\nLicensed under CC BY-NC 4.0."), ("a/b/c/d/z.py", None),
             ("ab/w.py", "nothing about any licence that is known here"), ("top.py", ""), (None, "code"), ("a/b/y.py", "code")]
    rows = {r["path"]: (r["licence"], r["found_in"]) for r in licences.file_licences(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("Apache-2.0", "a/x.py"), "a/b/y.py": ("MIT", "a/LICENSE"),
                    "a/b/c/LICENSE.txt": ("CC-BY-NC-4.0", "a/b/c/LICENSE.txt"), "a/b/c/d/z.py": ("CC-BY-NC-4.0", "a/b/c/LICENSE.txt"),
                    "ab/w.py": (None, None), "top.py": (None, None), None: (None, None)}
    assert licences.file_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def _own(spark, texts):
    rows = licences.file_licences(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()
    return {r["path"]: r["licence"] for r in rows if r["found_in"] == r["path"]}


def test_usual_notices_are_found(spark):
    # Usual notices with owners made up for the test.
    mit = licences.TEMPLATES["MIT"][2]
    bsd = licences.TEMPLATES["BSD-3-Clause"][3]
    gpl = textwrap.wrap(licences.TEMPLATES["GPL-3.0"][3], 60)
    apache = textwrap.wrap(licences.TEMPLATES["Apache-2.0"][3], 60)
    texts = {
        "1/a.c": "// SPDX-License-Identifier: MIT\nint main;", "2/a.c": "/* SPDX-License-Identifier: Apache-2.0 */\nint main;",
        "3/a.c": "# SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)\nx = 1", "4/LICENSE": "BSD 3-Clause License\n\nCopyright (c) 2020, Some Owner",
        "5/a.c": "\n".join(["/*", " * Some Program", " *", *[f" * {line}" for line in gpl], " */", "int main;"]),
        "6/a.py": "\n".join(["# Copyright 2021 Some Owner", "#", *[f"# {line}" for line in apache], "", "import os", "x = 1"]),
        "7/COPYING": "Copyright (c) 2020 Some Owner\n\n" + "\n".join(textwrap.wrap(mit, 70)), "8/LICENSE.md": f"Copyright Some Owner\n\n{bsd}",
        "9/LICENSE": "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n" + "Other words of the text. " * 500,
        "10/a.txt": "A shop needs a licence to sell this and a permit to build it.", "11/a.txt": "word " * 200_000 + "license"}
    assert _own(spark, texts) == {
        "1/a.c": "MIT", "2/a.c": "Apache-2.0", "3/a.c": "GPL-2.0", "4/LICENSE": "BSD-3-Clause", "5/a.c": "GPL-3.0", "6/a.py": "Apache-2.0",
        "7/COPYING": "MIT", "8/LICENSE.md": "BSD-3-Clause", "9/LICENSE": "GPL-2.0"}


def test_each_wording_finds_its_licence(spark):
    texts = {f"{name}/{i}/LICENSE": text for name, known in licences.TEMPLATES.items() for i, text in enumerate(known)}
    assert _own(spark, texts) == {path: path.split("/")[0] for path in texts}


def test_similarity_equals_the_plain_cosine(spark):
    terms = lambda t: [x for x in re.split(r"[^a-z0-9.-]+|[.](?=\s|$)", t.lower()) if re.search("[a-z0-9]", x)]
    known = {k: [terms(v) for v in texts] for k, texts in licences.TEMPLATES.items()}
    idf = lambda t: math.log(len(known) / max(1, sum(any(t in v for v in texts) for texts in known.values()))) + 1
    vector = lambda ts: {t: ts.count(t) * idf(t) for t in ts}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    notices = ["Released under the MIT License, see below", "GNU General Public License version 3", "This license is something else"]
    got = {r["key"]: (r["licence"], r["similarity"]) for r in licences.match_notices(
        spark.createDataFrame([(n, n) for n in notices], "key string, notice string")).collect()}
    for n in notices:
        a = vector(terms(n))
        best = max((sum(a.get(t, 0) * x for t, x in vector(v).items()) / size(a) / size(vector(v)), k) for k, vs in known.items() for v in vs)
        if best[0] >= licences.LEAST_COSINE:
            assert got[n][0] == best[1] and math.isclose(got[n][1], best[0], abs_tol=1e-6)
        else:
            assert n not in got


def test_inheritance_equals_walking_up_the_folders(spark):
    rng = random.Random(3)
    notices = ["Released under the MIT License", "Licensed under CC BY-NC 4.0", "plain text", None]
    files = {"/".join(rng.choice("ab") for _ in range(rng.randrange(5))) + rng.choice(["/LICENSE", "/x.txt", "/y.txt"]): rng.choice(notices)
             for _ in range(120)}
    own = {path: {"Rel": "MIT", "Lic": "CC-BY-NC-4.0"}.get((text or "")[:3]) for path, text in files.items()}

    def nearest(path):
        folder = path.rpartition("/")[0]
        while own[path] is None:
            if own.get(f"{folder}/LICENSE"):
                return own[f"{folder}/LICENSE"]
            if not folder:
                return None
            folder = folder.rpartition("/")[0]
        return own[path]

    rows = licences.file_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in rows} == {path: nearest(path) for path in files}
