"""Training-data operators: de-duplication, decontamination, scoring, tokens and chat text."""
