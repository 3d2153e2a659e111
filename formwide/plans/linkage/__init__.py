"""Record linkage: detect duplicate patients, spelling variants and duplicate forms."""
