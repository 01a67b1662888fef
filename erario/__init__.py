"""A Spark lakehouse for parliamentary expense claims, from a paginated API to reports and audits."""
