"""Maintain stored tables without a full reload: new releases, corrections and rekeying."""
