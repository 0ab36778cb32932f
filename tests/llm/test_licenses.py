from eventrisk.llm import licenses
from eventrisk.llm.tables import Scratch

SCHEMA = "path string, text string, license string"


def test_notices_and_inheritance(spark):
    prose = "the work of a version under this\nlicensed premises are rare"
    files = {
        "LICENSE": "Released under the MIT License.", "a/b/COPYING.txt": "x\nLicensed under the Apache License, Version 2.0.\n",
        "a/readme": prose, "a/b/c/d.py": prose, "a/b/e.py": f"{prose}\nLicensed under CC BY-NC 4.0.\n{prose}", "top.py": None,
        "ab/LICENSE.md": prose, "ab/x": "", "a/b/c/notice": "This work is licensed under the GNU General Public License, version 3.",
        **{f"z/{i}": f"plain words number {i} of the text" for i in range(80)},
    }
    rows = [(p, t, "") for p, t in files.items()] + [(None, "All rights reserved", ""), ("top.py", None, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    found = {r.path: (r.license, r.found_in) for r in got}
    assert found["LICENSE"] == found["a/readme"] == found["top.py"] == found["ab/x"] == found["ab/LICENSE.md"] == ("MIT", "LICENSE")
    assert found["a/b/COPYING.txt"] == ("Apache-2.0", "a/b/COPYING.txt")
    assert found["a/b/c/d.py"] == ("GPL-3.0", "a/b/c/notice")
    assert found["a/b/e.py"] == ("CC-BY-NC-4.0", "a/b/e.py")
    assert found[None] == (None, None)
    assert all(r.similarity is None or 0.7 <= r.similarity <= 1.000001 for r in got)


MIT = """MIT License

Copyright (c) 2021 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""


def licences(spark, texts):
    files = {**texts, **{f"plain/{i}": f"plain words number {i} of the text" for i in range(60)}}
    got = licenses.scan_licenses(spark.createDataFrame([(p, t, "") for p, t in files.items()], SCHEMA)).collect()
    assert len(got) == len(files) and all(r.license is None for r in got if r.path.startswith("plain/"))
    return {r.path: r.license for r in got if r.path in texts}


def test_full_texts_and_versions(spark):
    header = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License "
              "as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    prose = "a long line of its own words runs on before the notice comes at last. "
    texts = {
        "a/LICENSE": MIT, "b/LICENSE": MIT.split("\n\n", 1)[1], "c/COPYING": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n",
        "d/COPYING": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n", "e/x.py": header.format(2), "f/x.py": header.format(3),
        "g/x": "This work is licensed under the GNU General Public License, version 2.", "h/x": prose * 30 + "All rights reserved. " + prose,
    }
    assert licences(spark, texts) == {
        "a/LICENSE": "MIT", "b/LICENSE": "MIT", "c/COPYING": "GPL-2.0", "d/COPYING": "GPL-3.0", "e/x.py": "GPL-2.0", "f/x.py": "GPL-3.0",
        "g/x": "GPL-2.0", "h/x": "LicenseRef-proprietary"}


def test_a_notice_is_found_however_common_it_is(spark):
    for n in (3, 200):
        texts = {f"a/{i}": f"words {i}\n{'All rights reserved' if i % 2 else 'Licensed under CC BY 4.0'}\nmore" for i in range(n)}
        assert licences(spark, texts) == {f"a/{i}": "LicenseRef-proprietary" if i % 2 else "CC-BY-4.0" for i in range(n)}


def test_a_notice_in_many_files_is_compared_once(spark):
    kept = []

    class Recorded(Scratch):
        def keep(self, df):
            kept.append(super().keep(df))
            return kept[-1]

    files = spark.createDataFrame([(f"a/{i}", f"plain words number {i} of the text\nAll rights reserved\nand many plain words more", "") for i in range(200)], SCHEMA)
    found = licenses.match_notices(files, licenses.TEMPLATES, 0.7, Recorded(spark, "licenses"))
    assert [r.license for r in found.collect()] == ["LicenseRef-proprietary"] * 200
    assert kept[-1].count() == 1


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
