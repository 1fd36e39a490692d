"""Models trained on fleet history: failure risk, transfer time, host clusters, log templates and adoption."""
