"""Tests for decoding images and preprocessing them for vision models."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from pictolex.functions.images import to_image_arrays
from pictolex.functions.pixels import CHANNEL_STDS, CHANNEL_MEANS, normalised_crop
from pictolex.operators.pictures import (
    decode_pictures,
    describe_crops,
    describe_pictures,
    find_rejects,
    prepare_crops,
)
from pictolex.plans import images
from tests.pictures import (
    make_image_files_df,
    load_files,
    make_random_pixels,
    picture,
    encode_png,
    write_files,
)
from tests.support import collect_sorted_tuples


def decoded(spark, contents):
    rasters = decode_pictures(make_image_files_df(spark, contents)).toArrow()
    return dict(
        zip(
            rasters["path"].to_pylist(),
            to_image_arrays(rasters["raster"].combine_chunks()),
        )
    )


def test_all_color_modes_decode_to_exact_rgb(spark):
    pixels = make_random_pixels(0, channels=4)
    palette = make_random_pixels(1, 1, 256)[0]
    grayscale = np.repeat(pixels[..., :1], 3, axis=2)
    cases = {
        "rgb.jpg": (encode_png(pixels[..., :3]), pixels[..., :3]),
        "alpha.jpg": (encode_png(pixels), pixels[..., :3]),
        "grey.jpg": (encode_png(pixels[..., :1]), grayscale),
        "grey_alpha.jpg": (encode_png(pixels[..., :2]), grayscale),
        "palette.jpg": (encode_png(pixels[..., :1], palette), palette[pixels[..., 0]]),
    }
    rasters = decoded(spark, {path: content for path, (content, _) in cases.items()})
    for path, (_, rgb) in cases.items():
        np.testing.assert_array_equal(rasters[path], rgb)


def test_jpeg_decoding_matches_spark_image_source(spark, small_data_dir, tmp_path):
    valid_contents = load_files(small_data_dir).query("outcome == 'written'")["content"]
    contents = {
        f"{n}.jpg": content
        for n, content in enumerate(valid_contents)
        if content.startswith(b"\xff\xd8")
    }
    write_files(tmp_path, contents)
    rasters = decoded(spark, contents)
    color_images = (
        spark.read.format("image")
        .load(str(tmp_path))
        .select("image.*")
        .filter("nChannels = 3")
        .collect()
    )
    assert color_images
    for image in color_images:
        rgb = np.frombuffer(image.data, np.uint8).reshape(image.height, image.width, 3)[
            ..., ::-1
        ]
        np.testing.assert_array_equal(rasters[image.origin.rpartition("/")[2]], rgb)


def test_invalid_files_are_rejected_with_first_matching_reason(spark, small_data_dir):
    stored_contents = load_files(small_data_dir)["content"].dropna()
    jpeg = max(
        (content for content in stored_contents if content.startswith(b"\xff\xd8")),
        key=len,
    )
    valid_image = picture(0)
    # Deliberately corrupt files, including one whose header declares huge image dimensions.
    corrupt_contents = [
        valid_image[:40],
        jpeg[:-30],
        b"<html>404</html>",
        bytes(64),
        valid_image[:16] + b"\x7f" * 8 + valid_image[24:],
    ]
    long_path = "é" * 497 + ".jpg"
    contents = {
        "null.jpg": None,
        "empty.jpg": b"",
        "other.JPG": b"",
        long_path: picture(1),
        long_path[1:]: picture(1),
    }
    rejects_df = find_rejects(
        make_image_files_df(
            spark,
            contents
            | {f"{n}.jpg": content for n, content in enumerate(corrupt_contents)},
        )
    )
    reasons = {
        "null.jpg": "no_content",
        "empty.jpg": "no_content",
        long_path: "path_too_long",
    }
    assert dict(collect_sorted_tuples(rejects_df, "path", "reason")) == reasons | {
        f"{n}.jpg": "undecodable" for n in range(len(corrupt_contents))
    }
    assert all(detail for (detail,) in collect_sorted_tuples(rejects_df, "detail"))


@pytest.mark.parametrize("shape", [(1, 1), (3, 7), (300, 400), (2000, 3)])
def test_solid_color_image_yields_uniform_crop_at_any_size(shape):
    color = np.array([10, 128, 250], np.uint8)
    crop = normalised_crop(np.broadcast_to(color, (*shape, 3)))
    expected = (color / 255 - CHANNEL_MEANS) / CHANNEL_STDS
    np.testing.assert_allclose(
        crop, np.broadcast_to(expected[:, None, None], (3, 224, 224)), atol=1e-5
    )


def test_crops_are_centered_and_channels_first(spark):
    pixels = make_random_pixels(0, 256, 300)
    [(values,)] = collect_sorted_tuples(
        prepare_crops(
            make_image_files_df(
                spark, {"a.jpg": encode_png(pixels), "b.jpg": b"no picture"}
            )
        ),
        "values",
    )
    expected = (pixels[16:240, 38:262] / 255 - CHANNEL_MEANS) / CHANNEL_STDS
    np.testing.assert_allclose(values, expected.transpose(2, 0, 1).ravel(), atol=1e-5)


def test_decode_preprocess_and_reject_plans_match_expected_outcomes(spark, data_dir):
    files = load_files(data_dir)
    sizes = collect_sorted_tuples(
        images.image_decode(spark, data_dir), "path", "height", "width"
    )
    assert {path for path, *_ in sizes} == set(
        files.query("outcome in ('written', 'path_too_long')").index
    )

    preprocessed_df = images.image_preprocess(spark, data_dir).filter(
        col("n_values") == 3 * 224 * 224
    )
    expected_sizes = [
        (path, *((256, 256 * w // h) if h < w else (256 * h // w, 256)))
        for path, h, w in sizes
    ]
    assert (
        collect_sorted_tuples(
            preprocessed_df, "path", "resized_height", "resized_width"
        )
        == expected_sizes
    )

    expected_rejects = files.query("outcome not in ('written', 'skipped')")[
        ["outcome", "n_bytes"]
    ]
    assert set(
        collect_sorted_tuples(
            images.image_rejects(spark, data_dir), "path", "reason", "n_bytes"
        )
    ) == set(expected_rejects.itertuples())


def test_channel_means_match_hand_computed_values(spark):
    pixels = np.array([[[255, 0, 51], [255, 102, 51]], [[0, 0, 51], [0, 102, 51]]])
    files_df = make_image_files_df(spark, {"a.jpg": encode_png(pixels)})
    assert collect_sorted_tuples(describe_pictures(files_df)) == [
        ("a.jpg", 2, 2, 127.5, 51.0, 51.0)
    ]
    # The crop is symmetric, so its means are (0.5 - 0.485) / 0.229, (0.2 - 0.456) / 0.224 and (0.2 - 0.406) / 0.225.
    [(_, *stats)] = collect_sorted_tuples(describe_crops(files_df))
    assert stats == pytest.approx(
        [256, 256, 150528, 0.06550, -1.14286, -0.91556], abs=1e-4
    )


def test_large_image_is_downsampled_by_averaging_and_reports_original_stats(spark):
    pixels = make_random_pixels(0, 1025, 1301)
    files = {"a.jpg": encode_png(pixels)}
    blocks = np.pad(
        pixels.astype(float), [(0, 1), (0, 1), (0, 0)], constant_values=np.nan
    ).reshape(513, 2, 651, 2, 3)
    np.testing.assert_allclose(
        decoded(spark, files)["a.jpg"], np.nanmean(blocks, axis=(1, 3)), atol=0.5
    )
    [(_, *stats)] = collect_sorted_tuples(
        describe_pictures(make_image_files_df(spark, files))
    )
    assert stats == pytest.approx([1301, 1025, *pixels.mean(axis=(0, 1))])
