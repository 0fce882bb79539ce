"""License phrases and notices in small texts."""

from __future__ import annotations

import re

from ventana.llm.license_scan import PHRASES, scan_licenses

TEXTS = {
    1: "Foo. CC BY, cc-by 4.0 and CC BY!",
    2: "This work is licensed under the GNU General Public License, version 3.",
    3: "All rights reserved. All  rights\nreserved. all rights are reserved",
    4: "Released under the new MIT License.",
    5: "of the and the license under the version",
    6: None,
    7: "",
    8: "ALL RIGHTS RESERVÉD general public licenseé",
    9: "word " * 40_000 + "Licensed under the Apache License, Version 2.0.",
    10: "Licensed under CC BY-NC 4.0.",
    11: "cc",
}


def test_scan(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in TEXTS.items()] + [(None, "cc by", None)], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert sorted(rows) == sorted(TEXTS)
    for k, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        r = rows[k]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert [rows[k].labels for k in (1, 2, 3, 4, 5, 9, 10)] == ["cc-by", "gpl", "reserved", "mit", "", "apache", "cc-by,cc-by-nc"]
    assert rows[5].score == 0 and rows[2].score == 1 and 0.7 < rows[4].score < 1


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_notices_with_added_and_missing_words(spark):
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software".split()
    grant = "to use copy modify and or distribute this software for any purpose with or without fee".split()

    def interrupted(words, every):
        return " ".join(w + " really" * (k % every == every - 1) for k, w in enumerate(words))

    texts = {
        1: interrupted(notice, 4),
        2: interrupted(notice, 2),  # half of the word pairs are gone
        3: " ".join(notice[:5] + notice[6:]),
        4: " ".join(reversed(notice)),
        5: "you may copy this software free of charge to any person " * 50,
        6: "Permission " + " ".join(grant) + " is hereby granted.",
        7: "This is free and unencumbered software, released into the public domain.",
    }
    rows = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert rows == {1: "mit", 2: "", 3: "mit", 4: "", 5: "", 6: "isc", 7: "public-domain"}
