"""File readers: write small files, read them back, compare with what was written."""

from __future__ import annotations

import json
import os
import struct
import tempfile
import zlib

import numpy as np

from trialframe.sources.files import read_csv, read_images, read_palette_json, read_text_lines


def _folder() -> str:
    return tempfile.mkdtemp(prefix="files-test-")


def test_csv_with_missing_tokens_and_two_headers(spark):
    d = _folder()
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write('TrialCode,Yield,Note\ntrial_1,1.5,"a, quoted"\ntrial_2,n/a,NA\n')
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write("TrialCode,Rain\ntrial_3,12\n")
    df = read_csv(spark, [os.path.join(d, "a.csv"), os.path.join(d, "b.csv")])
    rows = {r["TrialCode"]: r.asDict() for r in df.collect()}
    assert rows["trial_1"]["Note"] == "a, quoted"
    assert rows["trial_2"]["Note"] is None and rows["trial_2"]["Yield"] is None
    assert rows["trial_3"]["Rain"] == 12 and rows["trial_3"]["Yield"] is None


def test_text_lines_are_numbered_per_file(spark):
    d = _folder()
    content = {"trial_1_met.csv": ["head", "", "Date Rain", "20200101 1.0"], "trial_2_met.csv": ["x", "y"]}
    for name, lines in content.items():
        with open(os.path.join(d, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    got = {}
    for r in read_text_lines(spark, d).collect():
        got.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    assert got == {k: {i + 1: v for i, v in enumerate(lines)} for k, lines in content.items()}


def test_palette_last_entry_wins(spark):
    d = _folder()
    path = os.path.join(d, "palette.json")
    entries = [
        {"id": 0, "name": "Background", "color": [0, 0, 0]},
        {"id": 1, "name": "Stem", "color": [1, 2, 3]},
        {"id": 2, "name": "Head", "color": [1, 2, 3]},
    ]
    with open(path, "w") as f:
        json.dump(entries, f)
    got = sorted((r["class_id"], r["name"], list(r["color"])) for r in read_palette_json(spark, path).collect())
    assert got == [(0, "Background", [0, 0, 0]), (2, "Head", [1, 2, 3])]


def _png(path: str, rgb: np.ndarray) -> None:
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_images_decode_to_rgb(spark):
    d = _folder()
    rgb = np.arange(4 * 5 * 3, dtype=np.uint8).reshape(4, 5, 3)
    _png(os.path.join(d, "IMG_1.PNG"), rgb)
    with open(os.path.join(d, "notes.txt"), "w") as f:
        f.write("not an image")  # made up for the test: a stray text file in the folder
    rows = read_images(spark, d).collect()
    assert [r["file_name"] for r in rows] == ["IMG_1.PNG"]
    r = rows[0]
    assert (r["height"], r["width"], r["n_channels"]) == (4, 5, 3)
    assert bytes(r["data"]) == rgb.tobytes()
