"""License scan: phrase counts against a plain version, and edited notices. Texts are made up for the test."""

from __future__ import annotations

import random
import re

from clinlake.llm import license_scan as ls


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in ls.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_and_notices(spark):
    rng = random.Random(4)
    noise = lambda n: " ".join(rng.choice(["lorem", "ipsum", "the", "license", "under", "Été"]) for _ in range(n))
    apache, mit = ls.NOTICES[3][1].split(), ls.NOTICES[1][1].split()
    edited = apache[:9] + ["really"] + apache[9:15] + apache[16:]
    texts = {
        1: "MIT license mit License, MIT-LICENSE permit license",
        2: noise(200) + " " + " ".join(edited) + " " + noise(50),
        3: noise(30) + " // " + " // ".join(mit).upper() + noise(5),
        4: " ".join(mit[:12]),
        5: noise(300),
        6: None,
        7: "",
        8: "Licensed under CC BY-NC 4.0. " * 3,
        9: "apache license " + "word " * 50000 + "apache license",
        10: "ccby cc by cc_by gnu general public  license",
    }
    docs = spark.createDataFrame([*texts.items(), *texts.items(), (None, texts[1])], "doc_id long, text string")
    rows = ls.license_report(docs).collect()
    assert len(rows) == 21
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id or 1]), r
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}
    by = {r.doc_id: r for r in rows}
    assert by[2].labels == "apache-2.0" and abs(by[2].matches[0].start - 200) < 3 and by[2].score > 0.9
    assert by[3].labels == "mit" and by[3].matches[0].start == 30
    assert by[4].labels == by[5].labels == by[6].labels == by[7].labels == ""
    assert by[8].labels == "cc-by,cc-by-nc-4.0" and len(by[8].matches) == 3
    assert ls.license_report(docs.limit(0)).count() == 0


def test_very_many_phrases_take_linear_time():
    words = b"mit license x".split() * 100_000
    assert [at for at, _ in ls._phrase_places(words)] == list(range(0, 300_000, 3))
