"""Licence notices in texts that the test puts together."""

from tallyflow.llm import licenses
from tallyflow.llm.license_texts import NOTICES


def test_notices_are_found_where_they_stand(spark):
    mit = next(t for n, t in NOTICES if n == "MIT" and len(t) > 100)
    rows = [
        (1, "Some prose here.\nLicensed under the Apache License, Version 2.0.\nMore prose."),
        (2, "intro words\n\n" + mit + "\n\noutro"), (3, mit.upper()), (4, None), (5, ""),
        (6, "The licence of this work was much discussed in the press."), (7, "released UNDER the mit license"),
        (8, "a b\n\n\nLicensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3."),
        (8, "word " * 50000), (None, "MIT"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, licenses string")
    got = [(r.doc_id, r.licenses, [(m.start, m.stop) for m in r.matches]) for r in licenses.scan(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, ["Apache-2.0"], [(3, 11)]), (2, ["MIT"], [(2, 2 + len(mit.replace("/", " ").split()))]),
        (3, ["MIT"], [(0, len(mit.replace("/", " ").split()))]), (4, [], []), (5, [], []), (6, [], []),
        (7, ["MIT"], [(0, 5)]), (8, ["CC-BY-NC-4.0", "GPL-3.0"], [(2, 9), (9, 21)]), (8, [], []), (None, [], []),
    ], key=str)
    assert licenses.scan(docs.limit(0)).count() == 0


def test_notices_inside_lines_and_across_paragraphs(spark):
    full = {n: t for n, t in NOTICES if len(t) > 600}
    prose = "Some words about the weather and the sea.\n\n" * 5
    bsd = full["BSD-3-Clause"].replace("\n2.", "\n\n2.").replace("\n3.", "\n\n3.")
    apache = "Licensed under the Apache License, Version 2.0."
    rows = [
        (1, f"Copyright 2020 The Foo Project Authors. {apache}", ["Apache-2.0"]),
        (2, f"Copyright (c) 2001, Foo\nAll rights reserved.\n\n{bsd}\n{prose}", ["BSD-3-Clause"]),
        (3, f"{prose}{full['BSD-2-Clause']}{prose}", ["BSD-2-Clause"]),
        (4, f"See here: {apache} {apache} Parts are released under the\nMIT License, others not.", ["Apache-2.0", "MIT"]),
        (5, "This old tool was licensed under the Apache License, version 1.1 back then.", []),
        (6, f"{prose}{full['GPL-3.0']}{prose}", ["GPL-3.0"]), (7, prose * 20, []),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert {i: r.licenses for i, r in got.items()} == {i: names for i, _, names in rows}
    assert [(m.start, m.stop) for m in got[1].matches] == [(6, 14)] and len(got[4].matches) == 3
