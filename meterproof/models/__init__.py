"""Statistical and ML models. Cross-plant models use Spark ML; small ones run inside tasks."""
