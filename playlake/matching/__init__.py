"""Play-to-catalog match coverage, improved matching strategies and catalog cleaning."""
