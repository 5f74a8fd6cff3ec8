import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators import recognition, segmentation, training_logs
from riskframe.plans import media as jobs
from oracle import assert_matches_sql


def _mask_class(g):
    for bound, cls in segmentation.MASK_BANDS:
        if g < bound:
            return cls
    return 1 if g == 1.0 else 0


def test_pairing_and_logs_match_sql(spark, sf_dir):
    assert_matches_sql(jobs.pair_images_masks(spark, sf_dir), sf_dir, segmentation.PAIR_IMAGES_MASKS_SQL)
    assert_matches_sql(jobs.loss_by_epoch(spark, sf_dir), sf_dir, training_logs.LOSS_BY_EPOCH_SQL)
    assert_matches_sql(jobs.best_epoch(spark, sf_dir), sf_dir, training_logs.BEST_EPOCH_SQL)
    assert_matches_sql(jobs.labels_from_paths(spark, sf_dir), sf_dir, recognition.LABELS_FROM_PATHS_SQL)
    assert_matches_sql(jobs.character_vocabulary(spark, sf_dir), sf_dir, recognition.CHARACTER_VOCABULARY_SQL)


def test_mask_class_example(spark):
    df = spark.createDataFrame([("m", "mask", None, 1, 7, 1, [0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 1.0])],
                               "stem string, kind string, model string, height int, width int, channels int, pixels array<float>")
    assert jobs.segmentation.mask_to_classes(df).collect()[0].classes == [4, 3, 2, 1, 0, 0, 1]


def test_scores_against_numpy(spark, sf_dir):
    scenes = pd.read_parquet(f"{sf_dir}/scene_arrays.parquet")
    masks = scenes[scenes.kind == "mask"].drop_duplicates(["stem"]).set_index("stem")
    ce = {(r.stem, r.model): r for r in jobs.cross_entropy(spark, sf_dir).collect()}
    am = {(r.stem, r.model): r.classes for r in jobs.argmax_classes(spark, sf_dir).collect()}
    totals = {}
    for _, s in scenes[scenes.kind == "score"].drop_duplicates(["stem", "model"]).iterrows():
        sc = np.asarray(s.pixels, dtype=np.float64).reshape(-1, s.channels)
        pred = sc.argmax(axis=1)
        assert list(am[(s.stem, s.model)]) == pred.tolist()
        if s.stem not in masks.index:
            continue
        m = masks.loc[s.stem]
        if (m.height, m.width) != (s.height, s.width):
            continue
        truth = np.array([_mask_class(float(np.float32(g))) for g in m.pixels])
        top = sc.max(axis=1)
        loss = top + np.log(np.exp(sc - top[:, None]).sum(axis=1)) - sc[np.arange(len(truth)), truth]
        r = ce[(s.stem, s.model)]
        assert r.pixels == len(truth) and abs(r.mean_loss - loss.mean()) < 1e-6
        t = totals.setdefault(s.model, [0, 0, 0.0, 0])
        t[0] += 1
        t[1] += len(truth)
        t[2] += loss.sum()
        t[3] += int((pred == truth).sum())
    assert len(ce) == sum(t[0] for t in totals.values())
    for r in jobs.segmentation_scoring(spark, sf_dir).collect():
        t = totals[r.model]
        assert (r.images, r.pixels) == (t[0], t[1])
        assert abs(r.cross_entropy - t[2] / t[1]) < 1e-6 and abs(r.pixel_accuracy - t[3] / t[1]) < 1e-12


def test_normalize_law(spark, sf_dir):
    scenes = pd.read_parquet(f"{sf_dir}/scene_arrays.parquet")
    imgs = scenes[scenes.kind == "image"].set_index("stem")
    for r in jobs.channel_normalize(spark, sf_dir).collect():
        src = imgs.loc[r.stem]
        if isinstance(src, pd.DataFrame):
            src = src.iloc[0]
        raw = np.asarray(src.pixels, dtype=np.float64).reshape(-1, src.channels)[:, :3]
        got = np.asarray(r.pixels, dtype=np.float64).reshape(-1, 3)
        back = got * np.array(segmentation.CHANNEL_STDS) + np.array(segmentation.CHANNEL_MEANS)
        assert r.channels == 3 and np.allclose(back, raw / 255, atol=1e-5)


def test_resize_against_loops():
    rng = np.random.default_rng(3)
    h, w, c = 5, 7, 4
    px = rng.uniform(0, 255, h * w * c)
    out = segmentation.bilinear_resize(px, h, w, c, size=6).reshape(3, 6, 6)
    img = px.reshape(h, w, c)
    for ch in range(3):
        for y in range(6):
            for x in range(6):
                sy = min(max((y + 0.5) * h / 6 - 0.5, 0), h - 1)
                sx = min(max((x + 0.5) * w / 6 - 0.5, 0), w - 1)
                y0, x0 = int(math.floor(sy)), int(math.floor(sx))
                y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
                wy, wx = sy - y0, sx - x0
                v = ((1 - wy) * ((1 - wx) * img[y0, x0, ch] + wx * img[y0, x1, ch])
                     + wy * ((1 - wx) * img[y1, x0, ch] + wx * img[y1, x1, ch]))
                assert abs(out[ch, y, x] - v) < 1e-3


def test_image_prepare_shape(spark, sf_dir):
    rows = jobs.image_table_prepare(spark, sf_dir).collect()
    assert rows and all(len(r.pixels) == 3 * 256 * 256 and (r.height, r.width, r.channels) == (256, 256, 3) for r in rows)
    scenes = pd.read_parquet(f"{sf_dir}/scene_arrays.parquet")
    src = scenes[scenes.kind == "image"].iloc[0]
    got = [r for r in rows if r.stem == src.stem][0]
    expect = segmentation.bilinear_resize(src.pixels, src.height, src.width, src.channels)
    assert np.allclose(np.asarray(got.pixels), expect)


def test_collapse_example(spark):
    frames = []
    for k in [1, 1, 0, 1, 2, 2]:
        f = [0.0] * 20
        f[k] = 1.0
        frames.append(f)
    df = spark.createDataFrame([(1, "x/ab.png", "m", frames)], "sample_id long, path string, model string, frames array<array<float>>")
    r = recognition.sequence_collapse(df).collect()[0]
    assert (r.raw_text, r.collapsed_text, r.dropped_text) == ("22*233", "223", "22233")


def test_recognition_scoring_against_python(spark, sf_dir):
    pdf = pd.read_parquet(f"{sf_dir}/ocr_outputs.parquet").drop_duplicates(["sample_id", "model"])
    alphabet = recognition.OCR_ALPHABET

    def lev(a, b):
        d = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            prev, d[0] = d[0], i
            for j, cb in enumerate(b, 1):
                prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (ca != cb))
        return d[-1]

    stats = {}
    for _, r in pdf.iterrows():
        ks = [int(np.argmax(f)) for f in r.frames]
        collapsed = "".join(alphabet[k - 1] for i, k in enumerate(ks) if k != 0 and (i == 0 or k != ks[i - 1]))
        label = r.path.split("/")[-1].split(".")[0]
        s = stats.setdefault(r.model, [0, 0, 0, 0])
        s[0] += 1
        s[1] += collapsed == label
        s[2] += lev(collapsed, label)
        s[3] += len(label)
    for r in jobs.text_recognition_scoring(spark, sf_dir).collect():
        s = stats[r.model]
        assert (r.samples, r.exact_matches) == (s[0], s[1]) and abs(r.char_error_rate - s[2] / s[3]) < 1e-12
    enc = jobs.sequence_encode(spark, sf_dir).collect()
    labels = {r.sample_id: r.label for r in jobs.labels_from_paths(spark, sf_dir).collect()}
    assert all(r.decoded == labels[r.sample_id] for r in enc) and all(0 not in r.ids for r in enc)


def test_unreadable_image_keeps_its_row(spark, tmp_path):
    """The file is made up for the test."""
    from riskframe.sources.images import image_file_scan
    (tmp_path / "broken.png").write_bytes(b"not an image")
    row = image_file_scan(spark, str(tmp_path)).first()
    assert (row.stem, row.height, row.pixels, row.reason) == ("broken", None, None, "not a readable image")


def test_training_pairs_match_numpy(spark, sf_dir, tmp_path):
    scenes = pd.read_parquet(f"{sf_dir}/scene_arrays.parquet").drop_duplicates(["kind", "model", "stem"])
    images, masks = (scenes[scenes.kind == k].set_index("stem") for k in ("image", "mask"))
    rows = jobs.segmentation_training_set(spark, sf_dir, str(tmp_path / "left")).collect()
    same = {s for s in images.index.intersection(masks.index) if (images.height[s], images.width[s]) == (masks.height[s], masks.width[s])}
    assert {r.stem for r in rows} == same and len(rows) == len(same)
    left = {r.stem for r in spark.read.parquet(str(tmp_path / "left")).collect()}
    assert left == (set(images.index) | set(masks.index)) - same
    for r in rows[:5]:
        image, mask = images.loc[r.stem], masks.loc[r.stem]
        resized = segmentation.bilinear_resize(image.pixels, image.height, image.width, image.channels).reshape(3, -1)
        normal = (resized / 255 - np.array(segmentation.CHANNEL_MEANS)[:, None]) / np.array(segmentation.CHANNEL_STDS)[:, None]
        assert np.allclose(r.image, normal.ravel(), atol=1e-4)
        y, x = ((np.arange(256) + 0.5) * n / 256 for n in (mask.height, mask.width))
        grey = np.asarray(mask.pixels).reshape(mask.height, mask.width)[y.astype(int)][:, x.astype(int)]
        assert r.classes == [_mask_class(float(g)) for g in grey.ravel()]


def test_pixels_are_shuffled_once_for_scoring(spark, sf_dir):
    plan = segmentation.segmentation_scoring(jobs._scenes(spark, sf_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(stem") == 2  # masks and scores


def test_frames_as_rows_give_the_same_texts(spark, small_dir):
    outputs = spark.read.parquet(f"{small_dir}/ocr_outputs.parquet").dropDuplicates(["sample_id", "model"])
    rows = outputs.select("sample_id", "model", F.posexplode(recognition.frame_classes(F.col("frames"))).alias("frame", "class"))
    found = recognition.frame_rows_collapse(rows.unionByName(rows).orderBy(F.rand(3)))
    expected = recognition.sequence_collapse(outputs).where("raw_text != ''")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def test_normalized_images_turn_back(spark, small_dir):
    scenes = spark.read.parquet(f"{small_dir}/scene_arrays.parquet")
    sources = {r.stem: r for r in segmentation.images(scenes).collect()}
    for r in segmentation.undo_channel_normalize(segmentation.channel_normalize(scenes)).collect():
        source = sources[r.stem]
        pixels = np.array(source.pixels).reshape(-1, source.channels)[:, :3].ravel()
        assert np.abs(np.array(r.pixels) * 255 - pixels).max() < 1e-3


def test_images_are_resized_a_few_at_a_time():
    """The images are made up: a whole batch of them must not be held in its final size."""
    names, n = ["stem", "pixels", "height", "width", "channels"], 50
    pixels = pa.array([[float(i), math.nan, 7.0] * 4 for i in range(n)], pa.list_(pa.float32()))
    batch = pa.RecordBatch.from_arrays([pa.array([f"s{i}" for i in range(n)]), pixels, *(pa.array([k] * n, pa.int32()) for k in (2, 2, 3))], names=names)

    class Scenes:
        schema = StructType.fromDDL("stem string, pixels array<float>, height int, width int, channels int")

        def select(self, *columns):
            assert list(columns) == names
            return self

        def mapInArrow(self, resize, schema):
            return list(resize(iter([batch])))

    parts = segmentation.resize_images(Scenes(), 4)
    assert max(map(len, parts)) <= 8 and sum(map(len, parts)) == n
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["stem"] for r in rows] == [f"s{i}" for i in range(n)]
    assert rows[9]["pixels"] == [9.0] * 16 + [None] * 16 + [7.0] * 16


def test_training_pairs_are_prepared_a_few_at_a_time():
    """The scenes are made up: a batch of them must not be held in its final size, and gaps stay gaps."""
    n, size = 50, 4
    columns = {"stem": pa.array([f"s{i}" for i in range(n)]), "pixels": pa.array([[float(i), None, 7.0] * 4 for i in range(n)], pa.list_(pa.float32())),
               "height": pa.array([2] * n, pa.int32()), "width": pa.array([2] * n, pa.int32()), "channels": pa.array([3] * n, pa.int32()),
               "grey": pa.array([[0.1, 0.3, 1.0, None]] * n, pa.list_(pa.float32()))}
    parts = list(segmentation.prepare_pairs(iter([pa.RecordBatch.from_pydict(columns)]), size))
    assert max(map(len, parts)) <= 8
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["stem"] for r in rows] == [f"s{i}" for i in range(n)]
    first, _, last = (rows[9]["image"][c * 16:(c + 1) * 16] for c in range(3))
    assert np.allclose(first, (9 / 255 - 0.485) / 0.229) and np.allclose(last, (7 / 255 - 0.406) / 0.225)
    assert rows[9]["image"][16:32] == [None] * 16
    assert rows[9]["classes"] == [4, 4, 3, 3] * 2 + [1, 1, 0, 0] * 2
