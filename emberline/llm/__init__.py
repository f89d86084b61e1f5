"""Text preprocessing operators for language model training. No other package depends on them."""
