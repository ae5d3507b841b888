"""Models trained on the archive: imputation, forecasting, flight styles, anomalies and manoeuvres."""
