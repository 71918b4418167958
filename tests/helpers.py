"""Settings and small tables built inside tests."""

from tessera.sources.settings import QCParams, Settings


def settings(**params) -> Settings:
    return Settings(
        input_root="/in", qc_root="/qc", tracker_file="tracker.csv",
        marker_genes=["GM"], control_prefixes=["CTRL_", "Neg"],
        metric_titles={"transcript_density_um2_per_gene": "Density per gene"},
        tracker_columns=["barcode", "experiment_id"], engine_version="test",
        panels=[("P1", "mouse"), ("P2", "human"), ("Mixed Case", "macaque")],
        instruments=[("ST0041", "kestrel"), ("ST00418", "heron"), ("ST00502", "osprey")],
        params=QCParams(**params),
    )
