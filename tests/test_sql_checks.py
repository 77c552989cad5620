import os

import pytest

from compare import assert_same_rows
from duck_views import duck
from pixelfold.plans import analytics, maintenance, reduction

CASES = [
    (reduction.scaler_stats_job, reduction.SCALER_STATS_SQL),
    (reduction.scale_features_job, reduction.SCALE_FEATURES_SQL),
    (reduction.feasible_k_job, reduction.FEASIBLE_K_SQL),
    (analytics.label_centroids_job, analytics.LABEL_CENTROIDS_SQL),
    (analytics.nearest_centroid_labels_job, analytics.NEAREST_CENTROID_SQL),
    (analytics.centroid_confusion_job, analytics.CENTROID_CONFUSION_SQL),
    (analytics.nearest_images_job, analytics.NEAREST_IMAGES_SQL),
    (maintenance.compact_features_job, maintenance.COMPACT_FEATURES_SQL),
    (maintenance.refresh_image_store_job, maintenance.REFRESH_IMAGE_STORE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables).execute(sql).fetchall())
