"""DataFrame-to-DataFrame operators: parsing, validation, merging, reports and audits."""
