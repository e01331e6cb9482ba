"""Data quality: declarative constraints and expectations, key audits and column profiles."""
