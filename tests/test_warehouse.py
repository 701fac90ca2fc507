"""Tests for tables updated through a write-then-publish commit protocol."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from unittest.mock import MagicMock

import pytest

from pictolex.sources.storage import CONDITIONAL_CREATE, Location
from tests.support import make_df, collect_sorted_tuples


def make_key_value_df(spark, *rows):
    return make_df(spark, "id bigint, value string", rows)


def test_exactly_one_concurrent_file_create_succeeds(spark, tmp_path):
    def try_create(content):
        with suppress(FileExistsError):
            Location(spark, str(tmp_path / "version.json")).create(content)
            return content

    with ThreadPoolExecutor(16) as pool:
        successful_writes = list(
            filter(None, pool.map(try_create, [bytes([n]) * 1000 for n in range(16)]))
        )
    assert (
        successful_writes == [(tmp_path / "version.json").read_bytes()]
        and len(list(tmp_path.iterdir())) == 1
    )


def test_create_skips_rename_when_store_supports_conditional_writes(spark, tmp_path):
    location = Location(spark, str(tmp_path / "version.json"))
    location._files = mock_fs = MagicMock()
    location.create(b"content")
    mock_fs.createFile().must.assert_called_once_with(CONDITIONAL_CREATE, True)
    mock_fs.createFile().must().build().write.assert_called_once_with(b"content")
    mock_fs.rename.assert_not_called()
