"""Statistical models of the answers: profiles, components, predictions and imputations."""
