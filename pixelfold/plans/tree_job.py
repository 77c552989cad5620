"""The whole job: an image tree to an audited table of reduced features.

compacted-first load → smallest-label report → first n per label → batched inference (run
once and materialised) → validity report → scaling and PCA → wide write → audit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import catalog, images, inference, neighbors
from pixelfold.operators.sampling import DEFAULT_N, first_n_with_payload
from pixelfold.plans.reduction import ReductionRun, materialize, reduce_sample
from pixelfold.sources.files import decode_sample, load_images, read_images, scan_files

log = logging.getLogger("pixelfold.tree_job")


def reduce_image_tree(
    spark: SparkSession,
    root: str,
    compact_path: str,
    output: str,
    model: inference.ImageModel,
    n: int = DEFAULT_N,
    k: int = 128,
    target_files: int | None = None,
    refresh: bool = False,
    partitions: int | None = None,
    batch_size: int = inference.DEFAULT_BATCH,
) -> ReductionRun:
    """Runs the job and returns its scores, fitted statistics and reports.

    The sample is drawn before inference, so a corrupt image uses its slot and is reported
    as invalid rather than replaced. The sample (at most n rows per label) is spread
    round-robin over ``partitions`` tasks, twice the cluster's parallelism by default, so
    inference load does not follow the label hash. Inference output is checkpointed once; the validity
    report, the fit and the projection all read that copy, so each image is evaluated once.
    """
    listing = load_images(spark, root, compact_path, refresh=refresh)
    smallest = catalog.smallest_label(listing.select("label")).collect()
    if smallest:
        log.info("smallest label: %r (%d files)", smallest[0]["label"], smallest[0]["count"])
    sample = materialize(first_n_with_payload(listing, n=n))
    if partitions is None:
        partitions = 2 * spark.sparkContext.defaultParallelism
    features = materialize(
        inference.featurize_decoded(decode_sample(sample), model, partitions=partitions, batch_size=batch_size).select("path", "label", "features")
    )
    return reduce_sample(spark, features, output, k=k, d=model.dim, target_files=target_files)


def contact_sheets(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """One picture per label of an image tree with the sample that would enter the fit, for a check by eye."""
    sample = first_n_with_payload(scan_files(spark, root).select("path", "label", "content"), n=n)
    return images.contact_sheets(decode_sample(materialize(sample)))


def label_unsorted(spark: SparkSession, root: str, model: inference.ImageModel, unsorted: str = "unsorted") -> DataFrame:
    """A category for every photo in the folder ``unsorted``, from the photos already sorted into folders.

    Returns ``path, predicted, distance``: the category whose mean feature vector is nearest, and how near.
    Both are NULL for photos that cannot be decoded, and for all photos while no category has a vector.
    """
    features = materialize(inference.featurize_decoded(read_images(spark, root), model).select("path", "label", "features"))
    vectors = features.filter("features is not null")
    is_unsorted = F.col("label").eqNullSafe(F.lit(unsorted))
    centres = materialize(neighbors.centroid_vectors(neighbors.label_centroids(vectors.filter(~is_unsorted), "features")))
    nearest = neighbors.nearest_centroid(vectors.filter(is_unsorted), centres, "features").select("path", "predicted", "distance")
    return features.filter(is_unsorted).select("path").join(nearest, "path", "left")
