"""Table builders of the raw, refined and gold layers and the reports over them."""
