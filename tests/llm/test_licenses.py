"""Licence scans of made-up texts, held against a plain search that looks at every block and every template."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from kerbside.llm.licenses import CONTAINMENT, NOTICES, PHRASES, STRIDE, scan_licenses

SCHEMA = "doc_id long, text string, row string, word string, found string"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "r", "w", "f") for k, t in texts], SCHEMA)


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_scan(text):
    words, found = plain_words(text), set()
    for block in range(0, len(words), STRIDE):
        held = words[block:block + 2 * STRIDE]
        for share, templates in ((1.0, PHRASES), (CONTAINMENT, NOTICES)):
            for label, template in templates:
                said = plain_words(template)
                places = tuple(i for i in range(block, min(block + STRIDE, len(words))) if words[i:i + len(said)] == said)
                part = len(set(said) & set(held)) / len(set(said))
                if part >= share and (places or share < 1):
                    found.add((label, " ".join(said), block // STRIDE, round(part, 9), places))
    return found


def test_every_block_that_matches_is_found(spark):
    filler = lambda n: " ".join(f"w{k}" for k in range(n))
    mit = dict(NOTICES)["mit"]
    reworded = mit.replace("free of charge", "at no cost")
    texts = [(1, None), (2, ""), (3, " ,. "), (4, "Released under the MIT License."), (4, "Released under the MIT License."),
             (None, "gnu GENERAL\npublic-license"), (5, filler(31) + " apache license " + filler(70) + " Apache, License"),
             (6, filler(50) + " " + reworded + " " + filler(90)), (7, "license mit; license: the mit"), (8, "CC BY-NC 4.0 " * 40),
             (9, "mit lizenz mit " * 30_000), (10, "x" * 200_000), (11, "MİT license, mit Kicense"), (12, mit.split(",")[0]),
             (13, " ".join(t for _, t in NOTICES) * 3)]
    got = Counter((r.doc_id, r.n_words, frozenset((f.label, f.template, f.block, round(f.share, 9), tuple(f.places)) for f in r.found))
                  for r in scan_licenses(frame(spark, texts)).collect())
    assert got == Counter((k, len(plain_words(t)), frozenset(plain_scan(t))) for k, t in texts)
    assert scan_licenses(frame(spark, [])).count() == 0


def test_own_templates(spark):
    found = scan_licenses(frame(spark, [(1, "beer ware licence"), (2, "ware beer")]), [("beer", "Beer-Ware")], [("any", "ware licence beer hall")], 0.75)
    assert {(r.doc_id, f.label) for r in found.collect() for f in r.found} == {(1, "beer"), (1, "any")}
    with pytest.raises(ValueError):
        scan_licenses(frame(spark, []), [("long", "word " * (STRIDE + 1))])
