"""Jobs over trees of JPEG photos, and reports over whole image tables, against plain NumPy versions."""

import os
import tempfile

import numpy as np
import pytest

from pixelfold.functions import codecs
from pixelfold.plans import reduction, tree_job
from pixelfold.sources import files

COLOURS = {"Apple 1": (200, 30, 40), "Pear+2": (60, 190, 50), "unsorted": (190, 40, 50)}


def _write_jpeg(spark, path, colour, side=16):
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(side, side, 1)
    graphics = image.createGraphics()
    graphics.setColor(jvm.java.awt.Color(*colour))
    graphics.fillRect(0, 0, side, side)
    jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(path))


@pytest.fixture(scope="module")
def photos(spark):
    root = tempfile.mkdtemp(prefix="pixelfold-photos-") + "/Photos"
    for label, colour in COLOURS.items():
        os.makedirs(f"{root}/{label}")
        for i in range(3):
            _write_jpeg(spark, f"{root}/{label}/{i}_100.jpg", tuple(level + i for level in colour))
    # made-up damage: a photo cut off before its end
    with open(f"{root}/Apple 1/0_100.jpg", "r+b") as photo:
        photo.truncate(os.path.getsize(photo.name) - 20)
    with open(f"{root}/Pear+2/3_100.jpg", "wb") as picture:
        picture.write(codecs.encode_png(np.full((8, 8, 3), COLOURS["Pear+2"], dtype=np.uint8)))
    return root


def test_contact_sheets_show_each_photo_in_its_tile(spark, photos):
    sheets = {r.label: r for r in tree_job.contact_sheets(spark, photos).collect()}
    assert {label: (r.n_images, r.n_invalid) for label, r in sheets.items()} == {"Apple 1": (3, 1), "Pear+2": (4, 0), "unsorted": (3, 0)}
    page = codecs.decode(sheets["Apple 1"].sheet).astype(int)
    assert page.shape == (320, 576, 3)
    assert page[:64, :64].max() == 0 and page[:64, 192:].max() == 0 and page[64:].max() == 0
    for i in (1, 2):
        assert np.abs(page[:64, 64 * i : 64 * (i + 1)] - np.array(COLOURS["Apple 1"]) - i).max() <= 4


def test_photos_with_bytes_after_their_end_are_whole(spark):
    root = tempfile.mkdtemp(prefix="pixelfold-trailers-")
    _write_jpeg(spark, f"{root}/whole.jpg", COLOURS["Apple 1"])
    with open(f"{root}/whole.jpg", "rb") as photo:
        whole = photo.read()
    # made-up files: padding, a second picture's start, and a cut photo that holds a whole preview in its header
    preview = b"\xff\xe1" + (len(whole) + 2).to_bytes(2, "big") + whole
    made = {"padded": whole + bytes(100), "second": whole + whole[:-20], "preview": whole[:2] + preview + whole[2:], "cut": whole[:2] + preview + whole[2:-20]}
    for name, content in made.items():
        with open(f"{root}/{name}.jpg", "wb") as photo:
            photo.write(content)
    found = {os.path.basename(r.path): r.rgb for r in files.read_images(spark, root, "*.jpg").collect()}
    assert found.pop("cut.jpg") is None
    assert len(found) == 4 and found["whole.jpg"] is not None and len(set(map(bytes, found.values()))) == 1


def test_refit_check_matches_projection(spark):
    draw = np.random.default_rng(4)
    old, new = draw.normal(size=(30, 6)) * [5, 3, 1, 1, 1, 0], draw.normal(size=(20, 6)) + 2
    rows = [("2025-01-01", x.tolist()) for x in old] + [("2025-12-01", x.tolist()) for x in new]
    frame = spark.createDataFrame(rows, "day string, features array<double>").selectExpr("timestamp(day) AS modification_time", "features")
    found = {r.group: r for r in reduction.refit_check(frame, "2025-09-15 00:00:00+00:00", k=2, d=6).collect()}
    std = old.std(axis=0, ddof=1)
    inverse = np.divide(1, std, out=np.zeros(6), where=std > 0)
    top = np.linalg.svd((old - old.mean(axis=0)) * inverse)[2][:2]
    for name, group in (("old", old), ("new", new)):
        centred = (group - old.mean(axis=0)) * inverse
        assert (found[name].n, found[name].k_used) == (len(group), 2)
        assert found[name].retained == pytest.approx(((centred @ top.T) ** 2).sum() / (centred**2).sum())
    alone = {r.group: r for r in reduction.refit_check(frame.limit(30), "2025-09-15 00:00:00+00:00", k=2, d=6).collect()}
    assert (alone["new"].n, alone["new"].retained) == (0, None)
