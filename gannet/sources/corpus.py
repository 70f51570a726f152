"""Folder-per-label sample corpora: ``root/<label>/<file>``.

Files are listed and read with Spark's ``binaryFile`` source (so listing and
reading are spread over tasks); the label is the name of the file's folder
directly under the root.  Files lying at the root itself, deeper than one
folder, or with another extension are stray and skipped.  Clips are NumPy
``.npy`` arrays decoded in Arrow batches (``allow_pickle=False``); images
keep their bytes.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.sources.sinks import write_samples

CLIP_EXTENSIONS = ("npy",)
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")

_SAMPLE_SCHEMA = ("label string, path string, kind string, length long, shape array<long>, "
                  "clip_values array<double>, image binary")


def scan_labelled_files(spark: SparkSession, root: str) -> DataFrame:
    """``label, path, kind, length, content`` for every clip or image one folder below ``root``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = F.regexp_replace(F.lit(root.rstrip("/")), "^file:", "")
    rel = F.regexp_replace(F.regexp_replace(F.col("path"), "^file:", ""), F.concat(F.lit("^"), base, F.lit("/")), "")
    parts = F.split(rel, "/")
    ext = F.lower(F.regexp_extract(F.col("path"), r"\.([^./]+)$", 1))
    kind = (F.when(ext.isin(*CLIP_EXTENSIONS), "clip").when(ext.isin(*IMAGE_EXTENSIONS), "image"))
    return (files.select(F.element_at(parts, 1).alias("label"), "path", kind.alias("kind"), "length", "content",
                         F.size(parts).alias("_depth"))
            .where((F.col("_depth") == 2) & F.col("kind").isNotNull()).drop("_depth"))


def decode_samples(files: DataFrame) -> DataFrame:
    """Decode clips to a flat ``clip_values`` array with its ``shape``; images keep their bytes."""
    def run(batches):
        for b in batches:
            shapes, values, images = [], [], []
            for kind, content in zip(b["kind"], b["content"]):
                if kind == "clip":
                    arr = np.load(io.BytesIO(content), allow_pickle=False)
                    shapes.append([int(d) for d in arr.shape])
                    values.append(arr.astype(float).reshape(-1).tolist())
                    images.append(None)
                else:
                    shapes.append(None)
                    values.append(None)
                    images.append(content)
            yield pd.DataFrame({"label": b["label"], "path": b["path"], "kind": b["kind"], "length": b["length"],
                                "shape": shapes, "clip_values": values, "image": images})

    return files.mapInPandas(run, _SAMPLE_SCHEMA)


def ingest_corpus(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Read the corpus into one labelled table; with ``out_path`` store it partitioned by label."""
    samples = decode_samples(scan_labelled_files(spark, root))
    if out_path is None:
        return samples
    write_samples(samples, out_path)
    return spark.read.parquet(out_path)
