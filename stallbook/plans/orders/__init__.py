"""Order line lifecycle: order, sale, return and settlement."""
