"""codeledger: clean, version and merge periodically published medical code lists on Spark."""
