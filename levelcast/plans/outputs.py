"""Job output paths, relative to the output directory. CSV outputs are directories of part files with headers."""

COMBINED_READINGS = "combined_readings"
REJECTED_FILES = "rejected_files"
FILE_AUDIT = "file_audit"
CELL_AUDIT = "cell_audit"
QUARANTINED_LINES = "quarantined_lines"
TRAINING_DATASET = "training_dataset"
FEATURE_MEDIANS = "feature_medians.json"
MODEL_RESULTS = "model_results"
FILE_PREDICTIONS = "file_predictions"
STATION_PREDICTIONS = "station_predictions"
LIVE_PREVIEW = "live_preview"
PREDICTION_LOG = "prediction_log"
EVIDENCE_REPORT = "evidence_report.json"
TEST_PREDICTIONS = "test_predictions"
DRIFT_REPORT = "drift_report.json"
