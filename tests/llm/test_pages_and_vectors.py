"""Web archives, vector links and components; all pages and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from adfunnel.llm import vectors, warc
from adfunnel.llm.components import connected_components
from adfunnel.llm.storage import shared_folder


def test_archives_return_every_page(spark):
    long = "<p>copied</p>" * 100
    html = {1: long, 2: "short", 3: long, 4: None, 5: "short", 6: "", 7: long, 8: "x" * 3_000_000, 9: "a\r\n\r\nb" * 200}
    pages = spark.createDataFrame([(k, f"http://example.org/{k}", v, "r") for k, v in html.items()], "page_id long, url string, html string, digest string")
    records = warc.write_bundles(pages, shared_folder(spark, "archives"), captured=datetime(2024, 3, 1, 1, tzinfo=timezone(timedelta(hours=1))))
    out = {r["page_id"]: r for r in warc.read_bundles(records).collect()}
    for key, value in html.items():
        data = (value or "").encode()
        assert (out[key]["payload_bytes"], out[key]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    assert {k: r["refers_to"] for k, r in out.items() if r["record_type"] == "revisit"} == {1: 7, 3: 7}
    for row in records.collect():
        (fields, _, payload), = warc.parse_records(warc.Bundle(row["path"]).record(row["frame"], row["offset"], row["length"]))
        assert fields["WARC-Record-ID"] == row["record_id"] and fields["WARC-Date"] == "2024-03-01T00:00:00Z"
        assert payload.decode() == ((html[int(row["record_id"][10:-1])] or "") if fields["WARC-Type"] == "response" else "")


def test_archives_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_bundles(warc.write_bundles(pages, shared_folder(spark, "archives"))).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 64))
    rows = [(centres[i % 40] + (i >= 40) * rng.normal(0, 0.18, 64)).tolist() for i in range(200)]
    rows += [rows[0], rows[0], [0.0] * 64, None, [], [float("nan")] * 64, [None] * 64, [1.0, 2.0]]
    units = [np.array(r, float) / np.linalg.norm(np.array(r, float)) for r in rows[:202]]
    near = np.array(units) @ np.array(units).T >= 0.95
    found = vectors.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    out = {r["vec_id"]: r for r in found.collect()}
    want = near.sum(axis=1) - 1
    got = np.array([out[i]["n_links"] for i in range(202)])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum() > 0
    assert out[201]["component_id"] == 0
    assert all(out[i]["n_links"] == 0 and out[i]["component_id"] == i for i in range(202, len(rows)))


def test_components_of_chains_stars_and_copies(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3), (9, 7), (9, 7)]
    rng.shuffle(links)
    out = {r["node"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
