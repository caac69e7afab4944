import csv
import hashlib
import io
import zipfile

import pytest
from pyspark.errors import PythonException
from firmlake.quality.jobs import landing_audit
from firmlake.quality.landing import audit_folder
from firmlake.sources.landing import download_files
from tests.support import (
    row_multiset,
    write_landing_files,
    run_sql,
    write_extracts,
    zip_bytes,
)

VALID_ARCHIVE = zip_bytes(
    {"a.DATA": b"1\n", "notes.txt": b"made-up notes"}, zipfile.ZIP_STORED
)
# Intentionally corrupted archives.
CORRUPT_ARCHIVES = {
    "cut off": VALID_ARCHIVE[:40],
    "empty file": b"",
    "wrong checksum in an unrelated member": VALID_ARCHIVE.replace(
        b"made-up", b"made+up"
    ),
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_landed_files(data_dir):
    return dict(sorted(row_multiset(run_sql(data_dir, "FROM landed_archives"))))


def read_archive_members(data_dir):
    """Yield (archive name, member name, content) for each archive member, ordered by archive name."""
    for name, content in read_landed_files(data_dir).items():
        if name.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                yield from (
                    (name, member, archive.read(member))
                    for member in archive.namelist()
                )


def parse_csv(content, n_columns):
    for line_no, line in enumerate(
        content.decode("ISO-8859-1").replace("\r\n", "\n").split("\n"), 1
    ):
        if line.strip(" "):
            fields = next(csv.reader([line], delimiter=";")) + [""] * n_columns
            yield line_no, [field or None for field in fields[:n_columns]]


def test_audit_reports_corrupt_and_duplicate_files(spark, tmp_path, any_scale):
    mixed_archive = zip_bytes(
        {
            "a.EMPRECSV": b"12",
            "b.SOCIOCSV": b"",
            "c.SOCIOCSV": b"345",
            "d.sociocsv": b"6",
        }
    )
    files = {
        "b.zip": mixed_archive,
        "a.tmp": mixed_archive,
        "c.zip": mixed_archive,
        "no members": zip_bytes({}),
        **CORRUPT_ARCHIVES,
    }
    assert set(
        row_multiset(
            landing_audit(
                spark, write_extracts(tmp_path, landed_archives=files.items())
            )
        )
    ) == {
        ("a.tmp", len(mixed_archive), True, 1, 2, 1, 6, None),
        ("b.zip", len(mixed_archive), True, 1, 2, 1, 6, "a.tmp"),
        ("c.zip", len(mixed_archive), True, 1, 2, 1, 6, "a.tmp"),
        ("no members", 22, True, 0, 0, 0, 0, None),
        *(
            (name, len(content), False, None, None, None, None, None)
            for name, content in CORRUPT_ARCHIVES.items()
        ),
    }


def test_folder_audit_matches_extract_audit(spark, data_dir, tmp_path):
    files = read_landed_files(data_dir) | CORRUPT_ARCHIVES
    expected_df = landing_audit(
        spark, write_extracts(tmp_path / "extracts", landed_archives=files.items())
    )
    assert row_multiset(
        audit_folder(spark, write_landing_files(tmp_path / "landing", files))
    ) == row_multiset(expected_df)


def test_download_preserves_file_names_and_contents(spark, tmp_path):
    write_landing_files(
        tmp_path / "remote", {"a.zip": VALID_ARCHIVE, "b c.zip": b"other"}
    )
    download_files(
        spark,
        [path.as_uri() for path in (tmp_path / "remote").iterdir()],
        str(tmp_path / "landing"),
    )
    downloaded_files = {
        path.name: path.read_bytes() for path in (tmp_path / "landing").iterdir()
    }
    assert downloaded_files == {"a.zip": VALID_ARCHIVE, "b c.zip": b"other"}


def test_failed_download_raises_and_leaves_no_files(spark, tmp_path):
    with pytest.raises(PythonException):
        download_files(
            spark, [(tmp_path / "missing.zip").as_uri()], str(tmp_path / "landing")
        )
    assert not list((tmp_path / "landing").iterdir())
