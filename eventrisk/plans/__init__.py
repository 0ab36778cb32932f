"""The fire/weather jobs: preparation, modeling and inspection, built on one workflow."""
