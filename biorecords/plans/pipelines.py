"""The end-to-end loads: raw archive records to one JSON document per unique record.

The duplicate filter runs first, then each interpreter adds one struct column to
the same row, so the aspects never have to be re-joined by id and no full copy of
the records is stored: the place and name lookups read their own few columns of
the raw rows. The caller chooses the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biorecords.interpret.basic import interpret_basic
from biorecords.interpret.location import interpret_location
from biorecords.interpret.measurement import interpret_measurement
from biorecords.interpret.multimedia import interpret_multimedia
from biorecords.interpret.taxonomy import interpret_taxonomy
from biorecords.interpret.temporal import interpret_temporal
from biorecords.operators.dedup import dedup_by_id
from biorecords.operators.documents import to_documents
from biorecords.operators.extensions import attach_extensions
from biorecords.operators.verbatim import with_verbatim
from biorecords.session import run_dir
from biorecords.sinks.documents import read_documents, write_documents
from biorecords.sources.archive import read_archive, read_archive_folder


def aspects(raw: DataFrame, extensions: dict[str, DataFrame], vocab: DataFrame | None, as_of,
            countries: DataFrame | None = None, taxa: DataFrame | None = None, max_distance: int = 1) -> DataFrame:
    """Unique records with `basic`, `temporal`, `multimedia` and `verbatim` struct columns.

    `countries` adds `location`, `taxa` adds `taxon`, and an extension named
    `measurement` adds `measurement`.
    """
    d = attach_extensions(dedup_by_id(raw), extensions)
    d = interpret_multimedia(interpret_temporal(interpret_basic(d, vocab), as_of))
    if countries is not None:
        d = interpret_location(d, countries, points_of=raw)
    if taxa is not None:
        d = interpret_taxonomy(d, taxa, max_distance, names_of=raw)
    if "measurement" in extensions:
        d = interpret_measurement(d)
    return with_verbatim(d, list(extensions))


def serviceless(raw: DataFrame, multimedia: DataFrame, vocab: DataFrame | None, as_of) -> DataFrame:
    """Documents with basic, temporal, multimedia and verbatim parts."""
    return to_documents(aspects(raw, {"multimedia": multimedia}, vocab, as_of))


def standard(raw: DataFrame, multimedia: DataFrame, vocab: DataFrame | None, countries: DataFrame,
             taxa: DataFrame, as_of, max_distance: int = 1) -> DataFrame:
    """Serviceless documents plus location and taxon objects resolved against the lookups."""
    return to_documents(aspects(raw, {"multimedia": multimedia}, vocab, as_of, countries, taxa, max_distance))


def with_measurements(raw: DataFrame, multimedia: DataFrame, measurement: DataFrame, vocab: DataFrame | None,
                      countries: DataFrame, taxa: DataFrame, as_of, max_distance: int = 1) -> DataFrame:
    """Standard documents plus a measurement object from the measurement extension."""
    extensions = {"multimedia": multimedia, "measurement": measurement}
    return to_documents(aspects(raw, extensions, vocab, as_of, countries, taxa, max_distance))


def index_archive(spark: SparkSession, path: str, target: str, vocab: DataFrame | None, countries: DataFrame | None,
                  taxa: DataFrame | None, as_of, mode: str = "error") -> DataFrame:
    """Read the archive at `path`, a folder or a zip, write its documents to the table `target` and read them back.

    Aspects whose lookup is None are left out, as is the measurement object when
    the archive has no such extension. An archive that lacks a declared file is
    refused before anything is written; `mode` is that of `write_documents`.
    """
    archive = read_archive(spark, path, work_dir=run_dir(spark, "unpacked"))
    extensions = {name: rows for name, rows in archive.extensions.items() if name in ("multimedia", "measurement")}
    write_documents(to_documents(aspects(archive.core, extensions, vocab, as_of, countries, taxa)), target, mode)
    return read_documents(spark, target)


def index_archive_folder(spark: SparkSession, folder: str, target: str, vocab: DataFrame | None, countries: DataFrame | None,
                         taxa: DataFrame | None, as_of, mode: str = "error") -> DataFrame:
    """Read all archives in `folder`, write their documents to the table `target` and read them back.

    The duplicate filter spans the folder: an id with differing copies in two archives has no document. Archives that can't be read are
    listed with the reason in the table `<target>-unread`. Lookups and `mode` are those of `index_archive`.
    """
    archive, unread = read_archive_folder(spark, folder, work_dir=run_dir(spark, "unpacked"))
    extensions = {name: rows for name, rows in archive.extensions.items() if name in ("multimedia", "measurement")}
    write_documents(to_documents(aspects(archive.core, extensions, vocab, as_of, countries, taxa)), target, mode)
    unread.write.mode("errorifexists" if mode == "error" else "overwrite").parquet(f"{target.rstrip('/')}-unread")
    return read_documents(spark, target)
